"""DuckDB SQL for the expected results of the load log jobs."""

LOAD_TOTALS = """
WITH results AS (
    SELECT *, count(*) OVER w AS attempts FROM (SELECT DISTINCT * FROM load_attempts)
    WINDOW w AS (PARTITION BY load_id, partition_no)
    QUALIFY attempt_no = max(attempt_no) OVER w
)
SELECT load_id, count(*) AS partition_count, count(*) FILTER (attempts > 1) AS retried_partitions,
       sum(rows_sent)::BIGINT AS rows_sent, sum(rows_loaded)::BIGINT AS rows_loaded,
       sum(task_seconds) AS task_seconds,
       CASE WHEN bool_or(timed_out) THEN 'timed_out'
            WHEN bool_or(rows_sent <> rows_loaded) THEN 'mismatch'
            WHEN sum(rows_sent) = 0 THEN 'empty'
            ELSE 'complete' END AS status
FROM results GROUP BY load_id
"""

LOGGED_VS_STORED_AUDIT = """
WITH logged AS (
    SELECT load_id, sum(rows_loaded)::BIGINT AS logged_rows
    FROM (SELECT DISTINCT * FROM load_attempts WHERE target_table = 'public.postings') GROUP BY 1
), stored AS (
    SELECT load_id, count(*) AS n FROM stored_postings GROUP BY 1
)
SELECT load_id, logged_rows, coalesce(n, 0) AS stored_rows,
       CASE WHEN logged_rows IS NULL THEN 'unlogged' WHEN stored_rows < logged_rows THEN 'lost'
            WHEN stored_rows > logged_rows THEN 'surplus' ELSE 'match' END AS verdict
FROM logged FULL JOIN stored USING (load_id)
"""

LOAD_STRAGGLERS = """
SELECT load_id, partition_no, attempt_no, worker,
       task_seconds / median(task_seconds) OVER w AS slowdown,
       if(rows_sent > 2 * median(rows_sent) OVER w, 'skew', 'slow') AS cause
FROM (SELECT DISTINCT * FROM load_attempts)
WHERE NOT timed_out AND rows_sent > 0 AND isfinite(task_seconds) AND task_seconds > 0
WINDOW w AS (PARTITION BY load_id)
QUALIFY count(*) OVER w >= 4 AND task_seconds > 3 * median(task_seconds) OVER w
"""

PEAK_CONNECTIONS = """
WITH spans AS (
    SELECT started_at,
           started_at + to_seconds(if(timed_out, 3600, ceil(task_seconds))) AS ended_at
    FROM (SELECT DISTINCT * FROM load_attempts)
    WHERE timed_out OR task_seconds > 0 AND task_seconds <= 86400
), swept AS (
    SELECT instant, step, sum(step) OVER (ORDER BY instant) AS now_open
    FROM (SELECT unnest([started_at, ended_at]) AS instant, unnest([1, -1]) AS step FROM spans)
)
SELECT instant::DATE AS load_day, count(*) AS opened, max(now_open)::BIGINT AS peak_open,
       first(instant ORDER BY now_open DESC, instant) AS peak_at
FROM swept WHERE step = 1 GROUP BY 1
"""
