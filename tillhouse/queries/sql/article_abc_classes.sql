WITH ranked AS (
    SELECT *, row_number() OVER best_first AS rank_no, sum(exact) OVER best_first AS so_far,
           sum(exact) OVER () AS total
    FROM (SELECT article_id, sum(price) AS exact FROM facts GROUP BY ALL HAVING exact > 0)
    WINDOW best_first AS (ORDER BY exact DESC, article_id)
)
SELECT article_id, exact::DOUBLE AS revenue, rank_no, so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN so_far - exact < total * 0.80 THEN 'A' WHEN so_far - exact < total * 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
