SELECT age_group, club_member_status, count(DISTINCT customer_id) AS unique_customers,
       count(*) AS num_purchases, round(sum(price), 2)::DOUBLE AS total_revenue,
       (2 * sum(ticks) + sign(sum(ticks)) * count(*)) // (2 * count(*)) / 1e4
           AS avg_spend_per_purchase
FROM sales GROUP BY ALL ORDER BY 5 DESC, 1, 2
