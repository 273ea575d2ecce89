WITH sold AS (
    SELECT article_id, count(*) AS times_purchased, round(sum(price), 2)::DOUBLE AS total_revenue,
           (2 * sum(ticks) + sign(sum(ticks)) * count(*)) // (2 * count(*)) / 1e4 AS avg_price
    FROM sales GROUP BY ALL
)
SELECT article_id, prod_name, product_type_name, index_group_name, sold.* EXCLUDE (article_id)
FROM sold JOIN articles USING (article_id) ORDER BY times_purchased DESC, article_id LIMIT 20
