WITH buyers AS (
    SELECT customer_id, age_group, club_member_status, (round(sum(price), 2) * 100)::BIGINT AS cents
    FROM sales GROUP BY ALL
),
loyalty AS (
    SELECT age_group, club_member_status,
           (2 * sum(cents) + sign(sum(cents)) * count(*)) // (2 * count(*)) / 100 AS amount
    FROM buyers GROUP BY ALL
)
SELECT 'obj1_avg_price_per_category' AS report,
       row_number() OVER (ORDER BY year, round(sum(price), 2) DESC, index_group_name) AS row_no,
       year || '|' || index_group_name AS row_key, round(sum(price), 2)::DOUBLE AS amount
FROM sales GROUP BY year, index_group_name
UNION ALL
SELECT 'obj2_top20_articles', row_number() OVER (ORDER BY count(*) DESC, article_id) AS row_no,
       article_id, round(sum(price), 2)
FROM sales GROUP BY article_id QUALIFY row_no <= 20
UNION ALL
SELECT 'obj3_monthly_trend', row_number() OVER (ORDER BY year, month), year || '|' || month,
       round(sum(price), 2)
FROM sales GROUP BY year, month
UNION ALL
SELECT 'obj4_customer_segments',
       row_number() OVER (ORDER BY round(sum(price), 2) DESC, age_group, club_member_status),
       age_group || '|' || club_member_status, round(sum(price), 2)
FROM sales GROUP BY age_group, club_member_status
UNION ALL
SELECT 'obj5_online_vs_store',
       row_number() OVER (ORDER BY icu_sort_key(department_name, 'en'), department_name,
                                   round(sum(price), 2) DESC, channel_name),
       department_name || '|' || channel_name, round(sum(price), 2)
FROM sales GROUP BY department_name, channel_name
UNION ALL
SELECT 'obj6_loyalty', row_number() OVER (ORDER BY amount DESC, age_group, club_member_status),
       age_group || '|' || club_member_status, amount
FROM loyalty
