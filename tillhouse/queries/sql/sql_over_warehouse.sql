SELECT year, week, is_weekend, count(DISTINCT date_id) AS trading_days, count(sale_id) AS units,
       count(DISTINCT customer_id) AS unique_customers, coalesce(sum(price), 0)::DOUBLE AS revenue
FROM days LEFT JOIN facts ON transaction_date = date_id GROUP BY ALL
