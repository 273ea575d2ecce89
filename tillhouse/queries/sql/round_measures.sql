SELECT article_id, sum(price)::DOUBLE AS revenue, round(sum(price), 2)::DOUBLE AS total_revenue,
       (2 * sum(ticks) + sign(sum(ticks)) * count(*)) // (2 * count(*)) / 1e4 AS avg_price
FROM sales GROUP BY ALL
