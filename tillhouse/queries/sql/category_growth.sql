WITH monthly AS (
    SELECT index_group_name AS category, month_start, sum(price) AS exact FROM sales GROUP BY ALL
)
SELECT category, month_start, exact::DOUBLE AS revenue,
       (sum(exact) OVER (PARTITION BY category, year(month_start) ORDER BY month_start))::DOUBLE
           AS year_to_date_revenue,
       exact::DOUBLE / (SELECT nullif(exact, 0)::DOUBLE FROM monthly e WHERE e.category = m.category
                        AND e.month_start + INTERVAL 1 MONTH = m.month_start) AS month_ratio,
       exact::DOUBLE / (SELECT nullif(exact, 0)::DOUBLE FROM monthly e WHERE e.category = m.category
                        AND e.month_start + INTERVAL 1 YEAR = m.month_start) AS year_ratio
FROM monthly m
