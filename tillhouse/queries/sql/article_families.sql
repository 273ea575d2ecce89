WITH RECURSIVE arcs AS (
    SELECT unnest([article_a, article_b]) AS src, unnest([article_b, article_a]) AS dst
    FROM article_pairs WHERE shared >= 3 AND shared * 50 >= greatest(support_a, support_b)
),
-- Only an article without a lower neighbour can give a family its name.
reached(founder, article_id) AS (
    SELECT DISTINCT article_id, article_id FROM facts
    WHERE article_id NOT IN (SELECT src FROM arcs WHERE dst < src)
    UNION
    SELECT founder, dst FROM reached JOIN arcs ON src = article_id WHERE dst > founder
)
SELECT article_id, min(founder) AS family_id, count(*) OVER (PARTITION BY min(founder)) AS family_size
FROM reached GROUP BY article_id
