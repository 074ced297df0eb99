"""DuckDB SQL for the expected results of the standard load jobs."""

from longshore.plans.common_sql import try_parse_date

EVENTS_LOAD_SUMMARY = """
SELECT event_type, count(*) AS row_count,
       sum(try_cast(value::VARCHAR AS DECIMAL(18,2)))::DECIMAL(28,2) AS total
FROM events GROUP BY event_type
"""

BULK_APPEND_LOAD = "SELECT * FROM lineitem"

STAGED_LOAD_COMMIT = "SELECT * FROM postings"

CHAIN_COMMIT_TABLES = """
SELECT 'accounts' AS table_name, account_id, account_name, NULL::BIGINT AS posting_id,
       NULL::DECIMAL(12,2) AS amount
FROM accounts
UNION ALL
SELECT 'postings', account_id, NULL, posting_id, amount FROM postings
"""

ORDER_MART_LOAD = """
SELECT date_trunc('month', o_orderdate)::DATE AS order_month, c_mktsegment AS market_segment,
       count(*) AS line_count, count(DISTINCT l_orderkey) AS order_count,
       sum(l_extendedprice) AS price_total
FROM lineitem
LEFT JOIN orders ON l_orderkey = o_orderkey
LEFT JOIN customer ON o_custkey = c_custkey
GROUP BY ALL
"""

CONCURRENT_STAGED_LOADS = """
SELECT if(amount > 0, 'credits', 'debits') AS load_name, posting_id, account_id, amount
FROM postings WHERE amount <> 0
"""

EMPTY_LOAD_NOOP = """
WITH loads(step, load_name, n) AS (
    SELECT 1, 'empty', 0::BIGINT
    UNION ALL SELECT 2, 'sparse', count(*) FROM postings WHERE account_id IS NULL
    UNION ALL SELECT 3, 'rest', count(account_id) FROM postings
)
SELECT load_name, n AS rows_sent, n AS rows_loaded,
       (sum(n) OVER (ORDER BY step))::BIGINT AS target_rows,
       count(nullif(n, 0)) OVER (ORDER BY step) AS commit_count
FROM loads
"""

PARTITION_LOAD_STATS = """
SELECT p::INTEGER AS partition_no, count(posting_id) AS rows_sent, count(posting_id) AS rows_loaded
FROM range(200) AS partitions(p)
LEFT JOIN postings ON p = coalesce((account_id % 200 + 200) % 200, 0)
GROUP BY p
"""

CONFORM_TO_TARGET = rf"""
WITH trimmed AS (
    SELECT update_id, account_id, account_name, trim(credit_limit, ' ') AS limit_text,
           trim(opened_on, ' ') AS date_text, trim(is_active, ' ') AS flag_text
    FROM account_updates
)
SELECT update_id, account_id, account_name,
       if(regexp_full_match(limit_text, '[+-]?\d+(\.\d+)?'),
          try_cast(limit_text AS DECIMAL(12,2)), NULL) AS credit_limit,
       {try_parse_date("date_text")} AS opened_on,
       CASE WHEN lower(flag_text) IN ('true', 't', '1') THEN true
            WHEN lower(flag_text) IN ('false', 'f', '0') THEN false END AS is_active,
       'basic' AS tier,
       CASE WHEN limit_text IS NOT NULL AND credit_limit IS NULL THEN 'credit_limit'
            WHEN date_text IS NOT NULL AND opened_on IS NULL THEN 'opened_on'
            WHEN flag_text IS NOT NULL AND is_active IS NULL THEN 'is_active' END AS failed_column
FROM trimmed
"""

CONSTRAINT_CHECKED_LOAD = """
WITH checked AS (
    SELECT posting_id, account_id, amount,
           CASE WHEN account_id IS NULL THEN 'null_account'
                WHEN amount IS NULL THEN 'null_amount'
                WHEN account_id NOT IN (SELECT account_id FROM accounts) THEN 'unknown_account'
           END AS fault
    FROM postings
)
SELECT posting_id, account_id, amount,
       coalesce(fault, if(row_number() OVER (PARTITION BY posting_id, fault) = 1,
                          'loaded', 'duplicate')) AS verdict
FROM checked
"""

PARENT_FIRST_LOAD_WAVES = """
WITH RECURSIVE reached(account_id, status, wave_no, root_id) AS (
    SELECT account_id, if(parent_id IS NULL, 'ready', 'orphan'), if(parent_id IS NULL, 0, NULL),
           if(parent_id IS NULL, account_id, NULL)
    FROM accounts WHERE parent_id IS NULL OR parent_id NOT IN (SELECT account_id FROM accounts)
    UNION ALL
    SELECT child.account_id, status, wave_no + 1, root_id
    FROM accounts AS child JOIN reached ON child.parent_id = reached.account_id
)
SELECT account_id, coalesce(status, 'cycle') AS status, wave_no, root_id
FROM accounts LEFT JOIN reached USING (account_id)
"""
