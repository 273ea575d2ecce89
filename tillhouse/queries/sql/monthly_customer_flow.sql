WITH active AS (
    SELECT DISTINCT customer_id, month_start,
           month_start = min(month_start) OVER (PARTITION BY customer_id) AS is_first
    FROM sales
),
carried AS (
    SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active
    FROM active
),
calendar AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM active
)
SELECT month_start, count(*) FILTER (is_first) AS first_time_customers,
       count(*) FILTER (NOT is_first AND was_active) AS retained_customers,
       count(*) FILTER (NOT is_first AND was_active IS NULL) AS returned_customers,
       count(*) FILTER (is_first IS NULL AND was_active) AS lapsed_customers
FROM calendar
LEFT JOIN (FROM active FULL JOIN carried USING (customer_id, month_start)) USING (month_start)
GROUP BY ALL
