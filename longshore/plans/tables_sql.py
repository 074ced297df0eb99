"""DuckDB reference queries for the table definition jobs."""

from longshore.plans.common_sql import AMOUNT_TOTAL, segment

_MONTH_PARTITION = """if(posted_at >= '2025-01-01' AND posted_at < '2025-07-01',
    strftime(posted_at, 'p%Y_%m'), 'default') AS partition_name"""

CREATE_TABLE_FROM_SCHEMA = """
SELECT column_name, ordinal, ddl_type, filled_rows
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM typed_rows) ON COLUMNS(*)
      INTO NAME column_name VALUE filled_rows)
JOIN (VALUES
    ('row_id', 1, 'BIGINT'), ('c_string', 2, 'TEXT'), ('c_bool', 3, 'BOOLEAN'),
    ('c_byte', 4, 'SMALLINT'), ('c_short', 5, 'INTEGER'), ('c_int', 6, 'INTEGER'),
    ('c_long', 7, 'BIGINT'), ('c_float', 8, 'FLOAT4'), ('c_double', 9, 'FLOAT8'),
    ('c_decimal', 10, 'NUMERIC(18,4)'), ('c_date', 11, 'DATE'), ('c_ntz', 12, 'TIMESTAMP'),
    ('c_ts', 13, 'TIMESTAMP WITH TIME ZONE'), ('c_binary', 14, 'BYTEA'),
    ('c_array', 15, 'INTEGER[]'), ('c_tags', 16, 'TEXT[]'), ('c_map', 17, 'TEXT'),
    ('c_struct', 18, 'TEXT')
) AS definition(column_name, ordinal, ddl_type) USING (column_name)
"""

CREATE_TABLE_LIKE = """
SELECT 'original' AS table_name, account_id, account_name, branch FROM accounts
UNION ALL
SELECT 'clone', account_id, account_name, 'unassigned' FROM account_updates
"""

CONSTRAINED_CLONE_LOAD = """
WITH counts AS (
    SELECT count(*) - count(account_name) AS nameless, count(account_name) AS named,
           count(account_name) FILTER (parent_id IS DISTINCT FROM account_id) AS sound
    FROM accounts
), loads AS (
    SELECT unnest(['nameless', 'named', 'valid', 'again']) AS load_name,
           unnest([nameless, named, sound, sound]) AS rows_offered,
           unnest(if(named = sound, ['not_null', 'loaded', 'duplicate_key', 'duplicate_key'],
                     ['not_null', 'check', 'loaded', 'duplicate_key'])) AS verdict,
           unnest([0, if(named = sound, named, 0), sound, sound]) AS clone_rows
    FROM counts
)
SELECT load_name, rows_offered, if(rows_offered = 0, 'empty', verdict) AS outcome, clone_rows,
       clone_rows AS defaulted_rows
FROM loads
"""

DROP_AND_RELOAD = f"""
SELECT phase, namespace_name, true AS table_exists, 8 AS column_count,
       (SELECT count(*) FROM stored_postings) AS row_count,
       (SELECT {AMOUNT_TOTAL} FROM stored_postings) AS amount_total
FROM (VALUES
    ('before', 'public'), ('before', 'archive'), ('dropped', 'archive'), ('reloaded', 'archive')
) AS untouched(phase, namespace_name)
UNION ALL SELECT 'dropped', 'public', false, 0, 0, 0
UNION ALL SELECT 'reloaded', 'public', true, 7, count(*), {AMOUNT_TOTAL} FROM postings
"""

APPEND_ONLY_COLUMNAR_TABLE = f"""
SELECT load_no, count(posting_id) AS row_count, {AMOUNT_TOTAL} AS amount_total,
       coalesce(sum(strlen(memo)), 0)::BIGINT AS memo_bytes
FROM unnest([1, 2, 3]) AS loads(load_no)
LEFT JOIN postings
    ON load_no >= CASE WHEN extract_no < 3 THEN 1 WHEN extract_no < 5 THEN 2 ELSE 3 END
GROUP BY load_no
"""

RANGE_PARTITIONED_TABLE = (
    f"SELECT {_MONTH_PARTITION}, posting_id, posted_at, amount FROM postings"
)

RANGE_PARTITION_RELOAD = f"""
SELECT {_MONTH_PARTITION}, posting_id, account_id, branch, posted_at, amount, memo, reloaded
FROM (SELECT *, false AS reloaded FROM stored_postings
      UNION ALL BY NAME SELECT *, true AS reloaded FROM postings)
WHERE reloaded = (partition_name = 'p2025_03')
"""

DEFAULT_PARTITION_SPLIT = """
WITH counted AS (
    SELECT *, strftime(posted_at, 'p%Y_%m') AS month,
           count(*) FILTER (extract_no < 5) OVER (PARTITION BY month) AS month_rows,
           count(*) FILTER (extract_no < 5) OVER () AS all_rows
    FROM postings
)
SELECT coalesce(if(100 * month_rows >= greatest(all_rows, 1), month, NULL), 'default')
           AS partition_name,
       posting_id, posted_at, amount, extract_no
FROM counted
"""

RANGE_SEGMENT_LAYOUT = f"""
SELECT if(year(o_orderdate) BETWEEN 1995 AND 2000, 'p' || year(o_orderdate), 'default')
           AS partition_name,
       {segment("o_custkey::VARCHAR", 24)} AS segment_id,
       count(*) AS row_count, min(o_orderkey) AS first_key, max(o_orderkey) AS last_key
FROM orders GROUP BY 1, 2
"""

COLOCATED_JOIN_LOAD = f"""
SELECT account_id, {segment("account_id::VARCHAR", 60)} AS segment_id,
       count(posting_id) AS posting_count, {AMOUNT_TOTAL} AS amount_total
FROM accounts LEFT JOIN postings USING (account_id) GROUP BY 1, 2
"""
