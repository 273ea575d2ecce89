WITH placed AS (
    SELECT customer_id, price, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month,
           date_diff('month', cohort_month, month_start) AS months_since
    FROM sales
),
grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
           unnest(generate_series(date_diff('month', cohort_month,
                                            (SELECT max(month_start) FROM sales)))) AS months_since
    FROM placed GROUP BY cohort_month
)
SELECT cohort_month, months_since::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       coalesce(sum(price), 0)::DOUBLE AS revenue
FROM grid LEFT JOIN placed USING (cohort_month, months_since) GROUP BY 1, 2, 3
