"""DuckDB reference SQL for the corpus queries that SQL can fully express. Tests compare query results against it."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
        unnest([array_to_string(words[i:i + 9], ' ')
                FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM split WHERE is_item AND len(words) > 0
), stretches AS (
    SELECT row_no, width, unnest(generate_series(1, len(words) - width + 1)) AS first_word,
        unnest([array_to_string(words[i:i + width - 1], ' ')
                FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM split JOIN (SELECT DISTINCT width FROM windows) ON width <= len(words) WHERE NOT is_item
), hit_words AS (
    SELECT row_no, item_id::VARCHAR AS item, unnest(range(first_word, first_word + width)) AS word_no
    FROM stretches JOIN windows USING (phrase, width)
), hits AS (
    SELECT row_no, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, hits.row_no IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (row_no) WHERE NOT is_item
"""
