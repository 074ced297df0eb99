"""DuckDB reference queries for the streaming jobs, treating the whole table as one batch."""

from longshore.plans.common_sql import (
    DECODED_LINES,
    MESSAGES,
    NON_OBJECT_REASON,
    escape_copy_field,
    json_is_id,
    json_is_number,
    json_value,
    line,
    segment,
)

_VALID_PAYMENTS = f"""(
    FROM {MESSAGES}
    WHERE topic IN ('payments', 'refunds') AND doc IS NOT NULL
        AND {json_is_id("id")} AND {json_is_number("amount")}
)"""

STREAM_JSON_TO_TABLE = f"""
SELECT {json_value("amount", "DOUBLE")} AS amount, {json_value("id", "BIGINT")} AS id,
       {json_value("name")} AS name
FROM {_VALID_PAYMENTS}
"""

STREAM_REJECT_QUARANTINE = f"""
SELECT topic, partition_no, msg_offset, msg_value,
       CASE WHEN doc IS NULL THEN {NON_OBJECT_REASON}
            WHEN NOT {json_is_id("id")} THEN 'bad_id'
            WHEN NOT {json_is_number("amount")} THEN 'bad_amount' END AS reason
FROM {MESSAGES} WHERE topic IN ('payments', 'refunds') AND reason IS NOT NULL
"""

STREAM_TOPIC_FANOUT_COMMIT = f"""
SELECT topic AS table_name, {json_value("id", "BIGINT")} AS id,
       {json_value("amount", "DOUBLE")} AS amount,
       if(topic = 'refunds', {json_value("payment_id", "BIGINT")}, NULL) AS payment_id
FROM {_VALID_PAYMENTS} WHERE topic = 'payments' OR {json_is_id("payment_id")}
"""

STREAM_LATE_ROWS_PARTITIONED = f"""
WITH timed AS (
    SELECT partition_no, msg_offset, {json_value("ts")} AS ts,
           try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ') AS parsed,
           if(strftime(parsed, '%Y-%m-%dT%H:%M:%SZ') = ts AND year(parsed) > 0, parsed, NULL)
               AS event_time
    FROM {MESSAGES} WHERE topic = 'payments' AND doc IS NOT NULL
)
SELECT if(event_time >= '2025-06-21' AND event_time < '2025-07-01',
          strftime(event_time, 'p%Y_%m_%d'), 'default') AS partition_name,
       partition_no, msg_offset, event_time
FROM timed
"""

STREAM_FROM_STORED_OFFSETS = """
SELECT topic, partition_no, msg_offset, msg_key, msg_value
FROM topic_records
LEFT JOIN (
    SELECT topic, partition_no, max(until_offset) AS stored FROM offset_commits
    WHERE group_name = 'warehouse_loader' GROUP BY ALL
) USING (topic, partition_no)
WHERE topic IN ('payments', 'refunds', 'devices') AND coalesce(msg_offset >= stored, true)
"""

STREAM_PUBLISHED_OFFSETS = f"""
SELECT topic, partition_no, min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset,
       try_cast(until_offset::HUGEINT - from_offset AS BIGINT) AS covered_offsets,
       count(doc) AS loaded_rows, count(*) - count(doc) AS rejected_rows,
       0::BIGINT AS pending_records
FROM {MESSAGES} WHERE topic IN ('payments', 'refunds') GROUP BY 1, 2
"""

STREAM_SEGMENT_EXPORT = f"""
SELECT {segment("msg_key", 60)} AS segment_id,
       {line(escape_copy_field("msg_key"), escape_copy_field("msg_value"))} AS line
FROM topic_records
"""

STREAM_SCHEMA_EVOLUTION = f"""
WITH loaded AS (SELECT doc FROM {MESSAGES} WHERE topic = 'payments' AND doc IS NOT NULL),
members AS (SELECT doc, unnest(list_distinct(json_keys(doc))) AS key FROM loaded)
SELECT key AS field_name,
       count(json_extract_string(doc, '/' || replace(replace(key, '~', '~0'), '/', '~1')))
           AS filled_rows,
       (SELECT count(*) FROM loaded) - filled_rows AS null_rows
FROM members GROUP BY key
"""

STREAM_BATCH_LEDGER = """
SELECT topic, partition_no, count(*) AS record_count, count(*) - count(msg_value) AS null_values,
       min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset
FROM topic_records GROUP BY ALL
"""

STREAM_DEDUP_REDELIVERIES = "SELECT DISTINCT * FROM topic_records"

STREAM_UPSERT_LATEST = """
SELECT * FROM (
    SELECT DISTINCT ON (topic, msg_key) topic, msg_key, appended_at, msg_value
    FROM topic_records WHERE topic IN ('payments', 'devices') AND msg_key IS NOT NULL
    ORDER BY appended_at DESC, partition_no DESC, msg_offset DESC
)
WHERE msg_value IS NOT NULL
"""

STREAM_COPY_FILE_INGEST = f"""
SELECT file_name, count(*) FILTER (status = 'ok') AS loaded_rows,
       count(*) FILTER (status <> 'ok') AS rejected_rows,
       coalesce(sum(amount) FILTER (status = 'ok'), 0)::DECIMAL(22,2) AS amount_total
FROM {DECODED_LINES} GROUP BY file_name
"""
