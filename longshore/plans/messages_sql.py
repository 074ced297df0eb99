"""DuckDB reference queries for the batch jobs on topics."""

from longshore.plans.common_sql import (
    MESSAGES,
    json_is_id,
    json_is_number,
    json_kind,
    json_value,
)

# Infer the common type of a group's non-null JSON values in column v.
_COMMON_TYPE = r"""CASE count(v)
    WHEN 0 THEN 'string'
    WHEN count(try_cast(regexp_extract(v, '^-?\d+$') AS BIGINT)) THEN 'bigint'
    WHEN count_if(regexp_full_match(v, '-?\d+')) THEN 'decimal'
    WHEN count_if(regexp_matches(v, '^[-\d]')) THEN 'double'
    WHEN count_if(json_type(v) = 'BOOLEAN') THEN 'boolean'
    WHEN count_if(json_type(v) = 'OBJECT') THEN 'struct'
    WHEN count_if(json_type(v) = 'ARRAY') THEN 'array'
    ELSE 'string'
END"""


def _children(container: str) -> str:
    """Build a lateral subquery that explodes a JSON object or array.

    Duplicate keys keep their last value.
    """
    return f"""LATERAL (
        SELECT key, nullif(arg_max(coalesce(value::VARCHAR, 'null'), id), 'null') AS child
        FROM json_each({container}) GROUP BY key
    )"""


JSON_SCHEMA_INFERENCE = rf"""
WITH RECURSIVE nodes(topic, field_path, above, v) AS (
    SELECT topic, NULL::VARCHAR, []::VARCHAR[], doc FROM {MESSAGES} WHERE doc IS NOT NULL
    UNION ALL
    SELECT topic,
           if(json_type(v) = 'ARRAY', field_path || '[]',
              concat(field_path || '.', regexp_replace(key, '[\\.\[]', '\\\0', 'g'))),
           list_append(above, field_path), child
    FROM (FROM nodes WHERE json_type(v) IN ('OBJECT', 'ARRAY')), {_children("v")}
), typed AS (
    SELECT topic, field_path, above, {_COMMON_TYPE} AS data_type, count(v) AS value_count
    FROM nodes WHERE field_path IS NOT NULL GROUP BY topic, field_path, above
)
SELECT topic, field_path, data_type, value_count FROM typed AS t
WHERE NOT EXISTS (
    FROM typed AS mixed
    WHERE mixed.topic = t.topic AND list_contains(t.above, mixed.field_path)
        AND mixed.data_type NOT IN ('struct', 'array')
)
"""

JSON_INFERRED_BATCH_LOAD = f"""
SELECT key AS field_name, (row_number() OVER (ORDER BY key))::INTEGER AS ordinal,
       {_COMMON_TYPE} AS data_type, count(v) AS filled_rows,
       if(data_type IN ('bigint', 'decimal', 'double'), sum(try_cast(v AS DOUBLE)), NULL)
           AS number_total
FROM (SELECT key, child AS v FROM {MESSAGES}, {_children("doc")} WHERE topic = 'refunds')
GROUP BY key
"""

JSON_NESTED_LOAD = f"""
SELECT {json_value("id", "BIGINT")} AS id, {json_value("device.os")} AS device_os,
       {json_value("device.build", "BIGINT")} AS device_build,
       if({json_kind("tags")} = 'ARRAY', json_extract_string(doc, '$.tags[*]'), NULL) AS tags,
       {json_value("battery", "DOUBLE")} AS battery
FROM {MESSAGES}
WHERE topic = 'devices' AND doc IS NOT NULL
    AND {json_is_id("id")} AND {json_is_number("battery")}
    AND {json_kind("tags")} IN ('NULL', 'ARRAY')
    AND {json_kind("device")} IN ('NULL', 'OBJECT') AND {json_is_id("device.build")}
"""

SCHEMA_DRIFT_REPORT = f"""
WITH shapes AS (
    SELECT topic, list_sort(list_distinct(json_keys(doc))) AS key_list, count(*) AS record_count,
           min((appended_at, partition_no, msg_offset)) AS arrival,
           min(appended_at) AS first_seen, max(appended_at) AS last_seen
    FROM {MESSAGES} WHERE doc IS NOT NULL GROUP BY 1, 2
), numbered AS (
    SELECT *, (row_number() OVER w)::INTEGER AS shape_no, first(key_list) OVER w AS first_keys
    FROM shapes WINDOW w AS (PARTITION BY topic ORDER BY arrival)
)
SELECT topic, shape_no, key_list,
       [k FOR k IN key_list IF NOT list_contains(first_keys, k)] AS added_keys,
       [k FOR k IN first_keys IF NOT list_contains(key_list, k)] AS missing_keys,
       record_count, first_seen, last_seen
FROM numbered
"""

MINUTE_BATCH_SIZES = """
SELECT batch_start, sum(n)::BIGINT AS record_count,
       coalesce(sum(bytes), 0)::BIGINT AS payload_bytes,
       count(*) AS partition_count, max(n) AS largest_partition_records
FROM (
    SELECT date_trunc('minute', appended_at) AS batch_start, topic, partition_no, count(*) AS n,
           sum(strlen(msg_value)) AS bytes
    FROM topic_records WHERE topic IN ('payments', 'refunds') GROUP BY ALL
)
GROUP BY batch_start
"""

CONSUMER_LAG = """
WITH resumes AS (
    SELECT group_name, topic, partition_no, max(until_offset) AS resume_offset
    FROM offset_commits GROUP BY ALL
), seen AS (
    SELECT *, coalesce(msg_offset >= resume_offset, true) AS pending
    FROM topic_records
    JOIN (SELECT DISTINCT group_name, topic FROM offset_commits) USING (topic)
    LEFT JOIN resumes USING (group_name, topic, partition_no)
)
SELECT group_name, topic, partition_no, resume_offset, max(msg_offset) + 1 AS end_offset,
       count(DISTINCT msg_offset) FILTER (pending) AS pending_records,
       min(appended_at) FILTER (pending) AS oldest_pending_at
FROM seen GROUP BY ALL
"""

OFFSET_COMMIT_AUDIT = """
WITH steps AS (
    SELECT group_name, topic, partition_no, unnest([from_offset, until_offset]) AS place,
           unnest([1, -1]) AS step
    FROM (SELECT DISTINCT * FROM offset_commits WHERE from_offset < until_offset)
), covers AS (
    SELECT group_name, topic, partition_no, place, least(sum(sum(step)) OVER w, 2) AS cover
    FROM steps GROUP BY group_name, topic, partition_no, place
    WINDOW w AS (PARTITION BY group_name, topic, partition_no ORDER BY place)
), borders AS (
    SELECT * FROM covers
    QUALIFY cover IS DISTINCT FROM
        lag(cover) OVER (PARTITION BY group_name, topic, partition_no ORDER BY place)
)
SELECT group_name, topic, partition_no, place AS from_offset,
       lead(place) OVER (PARTITION BY group_name, topic, partition_no ORDER BY place)
           AS until_offset,
       if(cover = 0, 'gap', 'replay') AS kind
FROM borders QUALIFY until_offset IS NOT NULL AND cover <> 1
"""
