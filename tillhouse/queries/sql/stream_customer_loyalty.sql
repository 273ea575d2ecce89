SELECT customer_id, count(*) AS total_purchases, round(sum(price), 2)::DOUBLE AS lifetime_value,
       min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase,
       CASE WHEN count(*) > 5 THEN 'loyal' WHEN count(*) > 1 THEN 'repeat' ELSE 'single' END AS tier
FROM facts GROUP BY customer_id
