"""DuckDB reference queries for the segment jobs."""

from longshore.plans.common_sql import AMOUNT_TOTAL, fnv, segment

_ACCOUNT_KEY = "account_id::VARCHAR"

SEGMENT_ASSIGN = f"""
SELECT topic, partition_no, msg_offset, msg_key, {fnv("msg_key")}::INTEGER AS key_hash,
       {segment("msg_key", 60)} AS segment_id
FROM topic_records
"""

SEGMENT_ASSIGN_COMPOSITE = f"""
SELECT posting_id, branch, account_id, {segment("branch || account_id", 60)} AS segment_id
FROM postings
"""

SEGMENT_REPARTITION = f"""
SELECT s AS partition_index, s AS min_segment, s AS max_segment, count(*) AS row_count,
       count(DISTINCT l_orderkey) AS order_count
FROM (SELECT l_orderkey, {segment("l_orderkey::VARCHAR", 60)} AS s FROM lineitem) GROUP BY s
"""

SEGMENT_PACK_WRITERS = f"""
SELECT segment_id, segment_id % 16 AS writer_no, count(*) AS row_count,
       {AMOUNT_TOTAL} AS amount_total
FROM (SELECT amount, {segment(_ACCOUNT_KEY, 60)} AS segment_id FROM postings) GROUP BY segment_id
"""

BALANCED_WRITER_PACKING = f"""
WITH RECURSIVE sizes AS MATERIALIZED (
    SELECT segment_id, count(*) AS row_count,
           coalesce(sum(strlen(msg_value)), 0)::BIGINT AS payload_bytes,
           row_number() OVER (ORDER BY payload_bytes DESC, segment_id) AS turn
    FROM (SELECT msg_value, {segment("msg_key", 60)} AS segment_id FROM topic_records)
    GROUP BY segment_id
), packing(turn, writer_no, loads) AS (
    SELECT 0::BIGINT, 0, repeat([0::BIGINT], 16)
    UNION ALL
    SELECT sizes.turn, lightest - 1,
           list_transform(loads, lambda load, i: load + if(i = lightest, payload_bytes, 0))
    FROM (SELECT *, list_position(loads, list_min(loads)) AS lightest FROM packing) AS so_far
    JOIN sizes ON sizes.turn = so_far.turn + 1
)
SELECT segment_id, row_count, payload_bytes, writer_no,
       (sum(payload_bytes) OVER (PARTITION BY writer_no))::BIGINT AS writer_bytes
FROM sizes JOIN packing USING (turn)
"""

PLACEMENT_AUDIT = f"""
SELECT stored_segment, count(*) AS row_count, count(*) FILTER (misplaced) AS misplaced_rows,
       count(DISTINCT account_id) FILTER (misplaced) AS misplaced_accounts,
       min(posting_id) FILTER (misplaced) AS first_misplaced_id
FROM (SELECT *, stored_segment <> {segment(_ACCOUNT_KEY, 24)} AS misplaced FROM stored_postings)
GROUP BY stored_segment
"""

HASH_RULE_DIAGNOSIS = f"""
WITH routed AS (
    SELECT *, {segment(_ACCOUNT_KEY, 24)} AS a, {segment(_ACCOUNT_KEY, 24, signed=False)} AS b,
           {segment(_ACCOUNT_KEY, 24, xor_first=True)} AS c
    FROM stored_postings
)
SELECT load_id, count(account_id) AS keyed_rows,
       count(account_id) FILTER (stored_segment = a) AS fnv1_signed,
       count(account_id) FILTER (stored_segment = b) AS fnv1_unsigned,
       count(account_id) FILTER (stored_segment = c) AS fnv1a_signed,
       CASE greatest(fnv1_signed, fnv1_unsigned, fnv1a_signed)
           WHEN 0 THEN NULL
           WHEN fnv1_signed THEN 'fnv1_signed'
           WHEN fnv1_unsigned THEN 'fnv1_unsigned'
           ELSE 'fnv1a_signed'
       END AS best_rule
FROM routed GROUP BY load_id
"""

_KEYED_LINES = rf"""(
    SELECT file_name, line_text,
           try_cast(regexp_extract(file_name, '_seg(\d{{1,4}})\.txt$', 1) AS INTEGER)
               AS file_segment,
           regexp_extract(line_text, '(?s)^(?:[^;\\]|\\.)*;(-?\d+|NULL)(?:;|$)', 1) AS key,
           CASE key WHEN '' THEN NULL WHEN 'NULL' THEN 0 ELSE {segment("key", 24)} END AS wanted
    FROM copy_lines
)"""

SEGMENT_FILE_REROUTE = rf"""
SELECT if(regexp_matches(line_text, '[\n\r]'), NULL, wanted) AS segment_id, line_text AS line
FROM {_KEYED_LINES}
"""

SEGMENT_FILE_PREFLIGHT = f"""
SELECT file_name, file_segment, count(*) AS line_count,
       count(*) - count(wanted) AS unreadable_lines,
       count(wanted) FILTER (wanted IS DISTINCT FROM file_segment) AS misplaced_lines,
       CASE WHEN file_segment IS NULL OR file_segment > 23 THEN 'bad_name'
            WHEN misplaced_lines > 0 THEN 'misplaced'
            WHEN unreadable_lines > 0 THEN 'unreadable'
            ELSE 'ready' END AS verdict
FROM {_KEYED_LINES} GROUP BY file_name, file_segment
"""

SEGMENT_FAILOVER_CHECK = f"""
WITH serving AS (
    SELECT DISTINCT ON (segment_no) segment_no AS s, host_name, preferred_role FROM segment_hosts
    WHERE is_up AND acting_role = 'primary' ORDER BY instance_id
), routed AS (
    SELECT {segment(_ACCOUNT_KEY, 24)} AS s, count(*) AS n FROM postings GROUP BY 1
)
SELECT s::INTEGER AS segment_id, host_name,
       CASE WHEN host_name IS NULL THEN 'down' WHEN preferred_role = 'primary' THEN 'normal'
            ELSE 'moved' END AS state,
       coalesce(n, 0) AS row_count
FROM range(24) AS segments(s) LEFT JOIN serving USING (s) LEFT JOIN routed USING (s)
"""
