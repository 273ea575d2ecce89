SELECT year, index_group_name AS category, count(*) AS num_transactions,
       (2 * sum(ticks) + sign(sum(ticks)) * count(*)) // (2 * count(*)) / 1e4 AS avg_unit_price,
       round(sum(price), 2)::DOUBLE AS total_revenue
FROM sales GROUP BY ALL ORDER BY 1, 5 DESC, 2
