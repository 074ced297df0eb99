"""DuckDB reference queries for the load and unload jobs."""

from longshore.plans.common_sql import (
    DECODED_LINES,
    escape_copy_field,
    line,
    try_parse_date,
    segment,
)

_POSTING_LINE = line("posting_id", "account_id", "amount", escape_copy_field("memo"))

COPY_CONNECTION_LOAD = f"SELECT {_POSTING_LINE} AS line FROM postings"

COPY_FILE_CHECKPOINT_LOAD = """
SELECT * REPLACE (list_sort(map_entries(c_map)) AS c_map) FROM typed_rows
"""

EXTERNAL_TABLE_LOAD = f"""
SELECT posting_id, account_id, posted_on, amount, memo FROM {DECODED_LINES} WHERE status = 'ok'
"""

SEGMENT_FILE_EXPORT = f"""
SELECT {segment("account_id::VARCHAR", 60)} AS segment_id, {_POSTING_LINE} AS line FROM postings
"""

JDBC_INSERT_LOAD = (
    "SELECT account_id, account_name, branch, parent_id, opened_on FROM accounts"
)

PIPED_LOADER_FEED = f"""
SELECT {line("account_id", escape_copy_field("account_name"), escape_copy_field("branch"), "parent_id", "opened_on")}
    AS line
FROM accounts
"""

FAST_ROUTE_LOAD = f"""
SELECT if(extract_no < 4, 'external', 'segment') AS route,
       if(posted_at >= '2025-01-01' AND posted_at < '2025-07-01',
          'p2025_q' || quarter(posted_at), 'default') AS partition_name,
       {segment("account_id::VARCHAR", 24)} AS segment_id,
       * REPLACE (amount::DECIMAL(18,4) AS amount)
FROM postings
"""

_TIMESTAMPTZ_PATTERN = (
    r".{10} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?[+-](0\d|1[0-5])(:[0-5]\d)?"
)

DATABASE_BULK_READ = rf"""
WITH split AS (
    SELECT segment_no, [
        if(field = '\N', NULL, array_to_string([
            if(starts_with(piece, '\'),
               translate(piece[2:], 'bfnrtv', decode(unhex('080c0a0d090b'))), piece)
            FOR piece IN regexp_extract_all(field, '(?s)\\.|[^\\]+')
        ], ''))
        FOR field IN regexp_extract_all(line_text || ';', '(?s)((?:[^;\\]|\\.)*);', 1)
    ] AS f
    FROM unload_lines WHERE regexp_full_match(line_text, '(?:[^\\\n\r]|\\[^\n\r])*')
)
SELECT segment_no,
    if(regexp_full_match(f[1], '-?\d+'), try_cast(f[1] AS BIGINT), NULL) AS notice_id,
    if(regexp_full_match(f[2], '-?\d+'), try_cast(f[2] AS BIGINT), NULL) AS account_id,
    if(regexp_full_match(f[3], '{_TIMESTAMPTZ_PATTERN}') AND {try_parse_date("f[3][:10]")} IS NOT NULL,
       try_cast(f[3] AS TIMESTAMPTZ), NULL) AS sent_at,
    if(regexp_full_match(f[4], '-?\d{{1,10}}\.\d\d'), try_cast(f[4] AS DECIMAL(12,2)), NULL)
        AS amount,
    CASE f[5] WHEN 't' THEN true WHEN 'f' THEN false END AS is_read,
    unhex(if(regexp_full_match(f[6], '\\x([0-9a-f]{{2}})*'), f[6][3:], NULL)) AS seal,
    f[7] AS body
FROM split
WHERE len(f) = 7 AND [text IS NULL FOR text IN f[:6]] = [
    notice_id IS NULL, account_id IS NULL, sent_at IS NULL, amount IS NULL, is_read IS NULL,
    seal IS NULL
]
"""
