"""DuckDB reference queries for the repair jobs."""

from longshore.plans.common_sql import MESSAGES, NON_OBJECT_REASON, json_value, segment

_POSTING_COLUMNS = "posting_id, account_id, branch, posted_at, amount, memo"
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(bool_or(s.{name} IS DISTINCT FROM t.{name}), '{name}', NULL)"
    for name in ("account_id", "branch", "posted_at", "amount", "memo")
)

SOURCE_TARGET_RECONCILE = f"""
WITH source AS (SELECT posting_id, count(*) AS n FROM postings GROUP BY 1),
target AS (SELECT posting_id, count(*) AS n FROM stored_postings GROUP BY 1),
changes AS (
    SELECT posting_id, concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS changed
    FROM (SELECT DISTINCT * FROM postings) AS s JOIN stored_postings AS t USING (posting_id)
    GROUP BY 1
)
SELECT posting_id,
       CASE WHEN target.n IS NULL THEN 'missing' WHEN source.n IS NULL THEN 'extra'
            WHEN changed <> '' THEN 'changed' WHEN target.n > source.n THEN 'surplus'
            WHEN target.n < source.n THEN 'short' END AS finding,
       coalesce(source.n, 0) AS source_rows, coalesce(target.n, 0) AS target_rows,
       coalesce(changed, '') AS changed_columns
FROM source FULL JOIN target USING (posting_id) LEFT JOIN changes USING (posting_id)
WHERE finding IS NOT NULL
"""

DAILY_CHECKSUM_AUDIT = f"""
WITH versions AS (
    SELECT posted_at, count(*) FILTER (in_source) AS s, count(*) FILTER (NOT in_source) AS t
    FROM (SELECT {_POSTING_COLUMNS}, true AS in_source FROM postings
          UNION ALL SELECT {_POSTING_COLUMNS}, false FROM stored_postings)
    GROUP BY {_POSTING_COLUMNS}
)
SELECT posted_at::DATE AS posted_on, sum(s)::BIGINT AS source_rows, sum(t)::BIGINT AS target_rows,
       bool_and(s = t) AS agrees
FROM versions GROUP BY 1
"""

SMALL_LOAD_COMPACTION = "SELECT * FROM postings"

MISSING_ROWS_BACKFILL = f"""
SELECT {_POSTING_COLUMNS}, false AS backfilled FROM stored_postings
UNION ALL
SELECT DISTINCT {_POSTING_COLUMNS}, true FROM postings ANTI JOIN stored_postings USING (posting_id)
"""

REPLAY_DUPLICATE_CLEANUP = f"""
SELECT {_POSTING_COLUMNS}, min(load_id) AS load_id, count(*) - 1 AS removed_copies
FROM stored_postings GROUP BY {_POSTING_COLUMNS}
"""

STAGED_UPSERT_ACCOUNTS = """
WITH winners AS (
    SELECT DISTINCT ON (account_id) * FROM account_updates WHERE account_id IS NOT NULL
    ORDER BY changed_at DESC NULLS LAST, update_id DESC
)
SELECT coalesce(a.account_id, w.account_id) AS account_id,
       if(update_id IS NULL, a.account_name, w.account_name) AS account_name,
       if(update_id IS NULL, a.branch, w.branch) AS branch, parent_id, update_id,
       CASE WHEN a.account_id IS NULL THEN 'inserted' WHEN update_id IS NULL THEN 'kept'
            ELSE 'updated' END AS change_kind
FROM accounts AS a FULL JOIN winners AS w ON a.account_id = w.account_id
"""

MISPLACED_ROWS_REPAIR = f"""
SELECT posting_id, account_id, load_id, {segment("account_id::VARCHAR", 24)} AS segment_id,
       nullif(stored_segment, segment_id) AS moved_from
FROM stored_postings
"""

CLUSTER_EXPANSION_MOVES = f"""
SELECT stored_segment AS from_segment, to_segment, count(*) AS row_count,
       count(DISTINCT account_id) AS account_count, stored_segment <> to_segment AS moves
FROM (SELECT *, {segment("account_id::VARCHAR", 36)} AS to_segment FROM stored_postings)
GROUP BY stored_segment, to_segment
"""

SKIPPED_BATCH_RECOVERY = """
WITH commits AS (
    SELECT * FROM offset_commits
    WHERE group_name = 'warehouse_loader' AND from_offset < until_offset
)
SELECT DISTINCT topic, partition_no, msg_offset, msg_key, msg_value
FROM topic_records AS r
WHERE EXISTS (
    FROM commits AS c
    WHERE c.topic = r.topic AND c.partition_no = r.partition_no AND from_offset > msg_offset
) AND NOT EXISTS (
    FROM commits AS c
    WHERE c.topic = r.topic AND c.partition_no = r.partition_no
        AND from_offset <= msg_offset AND msg_offset < until_offset
)
"""

REJECT_RETRY_LOAD = rf"""
WITH parsed AS (
    SELECT trim({json_value("id")}, ' ') AS id_text, trim({json_value("amount")}, ' ') AS sum_text,
           if(regexp_full_match(id_text, '[+-]?\d+'), try_cast(id_text AS BIGINT), NULL) AS id,
           if(regexp_full_match(sum_text, '[+-]?(\d+(\.\d+)?([Ee][+-]?\d+)?|Infinity)|NaN'),
              try_cast(sum_text AS DOUBLE), NULL) AS amount,
           CASE WHEN doc IS NULL THEN {NON_OBJECT_REASON}
                WHEN id_text IS NOT NULL AND id IS NULL THEN 'bad_id'
                WHEN sum_text IS NOT NULL AND amount IS NULL THEN 'bad_amount' END AS reason
    FROM {MESSAGES} WHERE topic = 'payments'
)
SELECT if(reason IS NULL, COLUMNS(['id', 'amount']), NULL), reason FROM parsed
"""
