WITH RECURSIVE arcs AS (
    SELECT src, dst, shared / sum(shared) OVER (PARTITION BY src) AS part
    FROM (SELECT unnest([article_a, article_b]) AS src, unnest([article_b, article_a]) AS dst, shared
          FROM article_pairs WHERE shared >= 5)
),
nodes AS (SELECT src AS article_id, count(*) AS links FROM arcs GROUP BY ALL),
scores(step, article_id, score) AS (
    SELECT 0, article_id, 1 / count(*) OVER () FROM nodes
    UNION ALL
    SELECT step + 1, dst, 0.15::DOUBLE / (SELECT count(*) FROM nodes) + 0.85 * sum(score * part)
    FROM scores JOIN arcs ON src = article_id WHERE step < 20 GROUP BY step, dst
)
SELECT article_id, links, score FROM scores JOIN nodes USING (article_id) WHERE step = 20
