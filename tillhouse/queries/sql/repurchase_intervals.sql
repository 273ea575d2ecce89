WITH visits AS (
    SELECT *, (transaction_date - lag(transaction_date)
               OVER (PARTITION BY customer_id ORDER BY transaction_date))::INTEGER AS gap
    FROM (SELECT DISTINCT customer_id, age_group, club_member_status, transaction_date FROM sales)
)
SELECT age_group, club_member_status, count(DISTINCT customer_id) AS returning_customers,
       count(*) AS gaps, sum(gap) / count(*) AS mean_gap_days,
       list(gap ORDER BY gap)[(count(*) + 1) // 2] AS median_gap_days,
       list(gap ORDER BY gap)[(9 * count(*) + 9) // 10] AS p90_gap_days
FROM visits WHERE gap IS NOT NULL GROUP BY age_group, club_member_status
