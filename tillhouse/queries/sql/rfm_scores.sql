WITH buyers AS (
    SELECT customer_id, count(DISTINCT transaction_date) AS frequency, sum(price) AS spent,
           ((SELECT max(transaction_date) FROM facts) - max(transaction_date))::INTEGER AS recency_days
    FROM facts GROUP BY customer_id
)
SELECT customer_id, recency_days, frequency, spent::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
