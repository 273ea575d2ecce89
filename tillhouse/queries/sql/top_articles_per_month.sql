WITH ranked AS (
    SELECT month_start, index_group_name AS category,
           row_number() OVER (PARTITION BY month_start, index_group_name
                              ORDER BY count(*) DESC, article_id) AS rank_no,
           article_id, count(*) AS units, sum(price)::DOUBLE AS revenue
    FROM sales GROUP BY month_start, index_group_name, article_id
)
SELECT chart.*, earlier.rank_no AS previous_rank_no
FROM ranked chart LEFT JOIN ranked earlier
  ON earlier.article_id = chart.article_id AND earlier.month_start + INTERVAL 1 MONTH = chart.month_start
WHERE chart.rank_no <= 20
