"""DuckDB SQL for the expected results of the recovery drills."""

from longshore.plans.common_sql import AMOUNT_TOTAL

STAGED_LOAD_ABORT = f"""
SELECT phase, count(posting_id) AS visible_rows, {AMOUNT_TOTAL} AS visible_amount,
       if(phase LIKE '%staged', (SELECT count(*) FROM postings WHERE extract_no >= 5), 0)
           AS staged_rows
FROM unnest(['before', 'staged', 'aborted', 'restaged', 'committed']) AS phases(phase)
LEFT JOIN postings ON extract_no < 5 OR phase = 'committed'
GROUP BY phase
"""

CHAIN_ROLLBACK = """
WITH phases(phase) AS (VALUES ('staged'), ('failed'), ('committed'))
SELECT phase, 'accounts' AS table_name, count(account_id) AS row_count,
       count(DISTINCT account_id) AS distinct_ids
FROM phases LEFT JOIN accounts ON parent_id IS NULL OR phase = 'committed' GROUP BY phase
UNION ALL
SELECT phase, 'postings', count(posting_id), count(DISTINCT posting_id)
FROM phases LEFT JOIN postings ON extract_no < 5 OR phase = 'committed' GROUP BY phase
"""

RETRY_SAFE_LOAD = "SELECT posting_id, account_id, amount, memo FROM postings"

LOAD_DEADLINE_FAILURE = """
WITH sizes AS (
    SELECT count(*) FILTER (extract_no < 5) AS healthy, count(*) FILTER (extract_no >= 5) AS stalled
    FROM postings
)
SELECT 'healthy' AS load_name, if(healthy = 0, 'empty', 'committed') AS outcome,
       healthy AS rows_offered, healthy AS target_rows
FROM sizes
UNION ALL
SELECT 'stalled', if(stalled = 0, 'empty', 'timed_out'), stalled, healthy FROM sizes
"""

EXTRACT_BACKFILL_RESUME = f"""
SELECT extract_no, count(*) AS row_count, {AMOUNT_TOTAL} AS amount_total,
       if(row_number() OVER (ORDER BY extract_no) <= count(*) OVER () // 2, 1, 2) AS run_no
FROM postings GROUP BY extract_no
"""

STREAM_RESTART_RESUME = (
    "SELECT topic, partition_no, msg_offset, msg_value FROM topic_records"
)
