WITH leading_rows AS (
    FROM transaction_rows WHERE origin <> 'feed' ORDER BY origin, line_no LIMIT 50000
),
sold AS (
    SELECT *, (price::DECIMAL(18, 4) * 10000)::BIGINT AS ticks
    FROM complete_rows SEMI JOIN leading_rows USING (origin, line_no)
    SEMI JOIN merged_articles USING (article_id) SEMI JOIN merged_customers USING (customer_id)
)
SELECT year(transaction_date)::INTEGER AS year, month(transaction_date)::INTEGER AS month,
       monthname(transaction_date) AS month_name, count(*) AS num_transactions,
       count(DISTINCT customer_id) AS unique_customers, round(sum(price), 2)::DOUBLE AS total_revenue,
       (2 * sum(ticks) + sign(sum(ticks)) * count(*)) // (2 * count(*)) / 1e4 AS avg_price
FROM sold GROUP BY ALL ORDER BY 1, 2
