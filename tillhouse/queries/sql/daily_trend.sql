WITH calendar AS (
    SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))::DATE
               AS sales_day
    FROM facts
)
SELECT sales_day, count(*) FILTER (transaction_date = sales_day) AS units,
       coalesce(sum(price) FILTER (transaction_date = sales_day), 0)::DOUBLE AS revenue,
       coalesce(sum(price) FILTER (transaction_date > sales_day - 7), 0)::DOUBLE AS revenue_7d,
       count(DISTINCT customer_id) AS buyers_28d
FROM calendar LEFT JOIN facts ON transaction_date BETWEEN sales_day - 27 AND sales_day
GROUP BY sales_day
