SELECT year(transaction_date)::INTEGER AS year, month(transaction_date)::INTEGER AS month,
       monthname(transaction_date) AS month_name, count(*) AS num_transactions,
       count(DISTINCT customer_id) AS unique_customers, round(sum(price), 2)::DOUBLE AS total_revenue,
       (2 * sum(ticks) + sign(sum(ticks)) * count(*)) // (2 * count(*)) / 1e4 AS avg_price
FROM sales GROUP BY ALL ORDER BY 1, 2
