"""DuckDB reference queries for the exact (non-approximate) profiling jobs."""

from longshore.plans.common_sql import segment

_INTEGER_PROFILE_TEMPLATE = """
SELECT '{0}' AS column_name, count(*) - count({0}) AS null_rows, min({0})::BIGINT AS smallest,
       max({0})::BIGINT AS largest,
       CASE count({0}) WHEN count(try_cast({0} AS SMALLINT)) THEN 'SMALLINT'
                       WHEN count(try_cast({0} AS INTEGER)) THEN 'INTEGER'
                       ELSE 'BIGINT' END AS ddl_type
FROM postings
"""

_TEXT_PROFILE_TEMPLATE = """
SELECT '{0}', count(*) - count({0}), min(length({0})), max(length({0})),
       'VARCHAR(' || greatest(max(length({0})), 1) || ')'
FROM postings
"""

COLUMN_SIZE_PROFILE = "UNION ALL".join(
    [
        *map(
            _INTEGER_PROFILE_TEMPLATE.format, ["posting_id", "account_id", "extract_no"]
        ),
        *map(_TEXT_PROFILE_TEMPLATE.format, ["branch", "memo"]),
    ]
)

DISTRIBUTION_KEY_ADVISOR = f"""
WITH keys AS (
    SELECT unnest([1, 2, 3, 4]) AS place,
           unnest([posting_id::VARCHAR, account_id::VARCHAR, branch,
                   account_id::VARCHAR || extract_no]) AS key
    FROM postings
), sizes AS (
    SELECT place, {segment("key", 60)} AS s, count(*) AS n FROM keys GROUP BY 1, 2
)
SELECT candidate, count(n)::INTEGER AS used_segments, if(count(n) = 60, min(n), 0) AS min_rows,
       coalesce(max(n), 0) AS max_rows, max(n) / (sum(n) / 60) AS skew,
       (row_number() OVER (ORDER BY max_rows, place))::INTEGER AS choice_rank
FROM (VALUES (1, 'posting_id'), (2, 'account_id'), (3, 'branch'), (4, 'account_id,extract_no'))
    AS candidates(place, candidate)
LEFT JOIN sizes USING (place)
GROUP BY place, candidate
"""
