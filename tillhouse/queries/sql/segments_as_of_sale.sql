WITH placed AS (
    SELECT *, (price::DECIMAL(18, 4) * 10000)::BIGINT AS ticks
    FROM complete_rows SEMI JOIN merged_articles USING (article_id) JOIN versions USING (customer_id)
    WHERE origin <> 'feed' AND (version_no = 1 OR valid_from <= transaction_date)
    QUALIFY version_no = max(version_no) OVER (PARTITION BY origin, line_no)
)
SELECT age_group, club_member_status, count(DISTINCT customer_id) AS unique_customers,
       count(*) AS num_purchases, round(sum(price), 2)::DOUBLE AS total_revenue,
       (2 * sum(ticks) + sign(sum(ticks)) * count(*)) // (2 * count(*)) / 1e4
           AS avg_spend_per_purchase
FROM placed GROUP BY ALL ORDER BY 5 DESC, 1, 2
