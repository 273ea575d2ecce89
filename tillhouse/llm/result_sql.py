"""Brute-force DuckDB reference queries for some predefined jobs, run on views of their tables."""

from tillhouse.llm.queries import URL_RULES

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT is_item, id, width, unnest(range(len(words) - width + 1)) AS first,
        unnest(list_transform(range(len(words) - width + 1),
            lambda i: array_to_string(words[i + 1:i + width], ' '))) AS passage
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 10)
), hits AS (
    SELECT d.id, b.id::VARCHAR AS item, unnest(range(d.first, d.first + d.width)) AS word
    FROM windows d JOIN windows b USING (passage) WHERE b.is_item AND NOT d.is_item
), totals AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (id) WHERE NOT is_item
"""

NEAREST_EMBEDDINGS = """
WITH codes AS (
    SELECT vec_id, list_filter(range(len(embedding)),
        lambda i: embedding[i + 1] > 0 AND NOT isnan(embedding[i + 1])) AS ones
    FROM embeddings WHERE len(embedding) > 0
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        len(q.ones) + len(c.ones) - 2 * len(list_intersect(q.ones, c.ones)) AS distance
    FROM codes q JOIN codes c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY distance, vec_id))::INT AS rank,
    vec_id, distance::INT AS distance
FROM distances QUALIFY rank <= 10
"""

# Only valid for pages without aliases, where the verdict depends on the rules alone.
URL_VERDICTS = f"""
WITH parts AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.action, 'allow') AS verdict,
    NULL::VARCHAR AS alias_rule
FROM parts p LEFT JOIN ({URL_RULES}) r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
