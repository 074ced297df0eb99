"""Brute-force DuckDB reference queries that define the expected output of some corpus jobs."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), spans AS (
    SELECT DISTINCT least(len(words), 10) AS span FROM worded WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, span, unnest(starts) AS start,
        unnest([array_to_string(words[i:i + span - 1], ' ') FOR i IN starts]) AS passage
    FROM (SELECT *, range(1, len(words) - span + 2) AS starts FROM worded, spans)
    WHERE NOT is_item OR span = least(len(words), 10)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item, unnest(range(doc.start, doc.start + doc.span)) AS word
    FROM windows doc JOIN windows item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(word) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
"""
