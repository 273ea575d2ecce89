WITH sold AS (
    SELECT *, (price::DECIMAL(18, 4) * 10000)::BIGINT AS ticks
    FROM (SELECT *, false AS is_added FROM facts UNION ALL SELECT *, true FROM added_facts)
)
SELECT year(transaction_date)::INTEGER AS year, month(transaction_date)::INTEGER AS month,
       monthname(transaction_date) AS month_name, count(*) AS num_transactions,
       count(DISTINCT customer_id) AS unique_customers, round(sum(price), 2)::DOUBLE AS total_revenue,
       (2 * sum(ticks) + sign(sum(ticks)) * count(*)) // (2 * count(*)) / 1e4 AS avg_price,
       count(*) FILTER (is_added) AS added_transactions
FROM sold GROUP BY ALL ORDER BY 1, 2
