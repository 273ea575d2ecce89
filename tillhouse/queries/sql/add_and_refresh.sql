WITH picked AS (
    FROM complete_rows WHERE origin <> 'feed'
),
sold AS (
    SELECT customer_id, article_id, transaction_date, price, index_group_name, department_name,
           age_group, club_member_status, if(sales_channel IN (1, 2), sales_channel, 0) AS channel
    FROM picked JOIN merged_articles USING (article_id) JOIN merged_customers USING (customer_id)
),
buyers AS (
    SELECT customer_id, age_group, club_member_status, (round(sum(price), 2) * 100)::BIGINT AS cents
    FROM sold GROUP BY ALL
)
SELECT 'dim_articles' AS output_name, count(*) AS row_count, NULL::DOUBLE AS amount FROM merged_articles
UNION ALL SELECT 'dim_customers', count(*), NULL FROM merged_customers
UNION ALL SELECT 'dim_date', count(DISTINCT transaction_date), NULL FROM picked
UNION ALL SELECT unnest(['fact_sales', 'v_sales_enriched']), count(*), sum(price) FROM sold
UNION ALL SELECT 'obj1_avg_price_per_category', count(*), sum(amount) FROM (
    SELECT round(sum(price), 2) AS amount FROM sold GROUP BY year(transaction_date), index_group_name)
UNION ALL SELECT 'obj2_top20_articles', count(*), sum(amount) FROM (
    SELECT round(sum(price), 2) AS amount FROM sold
    GROUP BY article_id ORDER BY count(*) DESC, article_id LIMIT 20)
UNION ALL SELECT 'obj3_monthly_trend', count(*), sum(amount) FROM (
    SELECT round(sum(price), 2) AS amount FROM sold GROUP BY last_day(transaction_date))
UNION ALL SELECT 'obj4_customer_segments', count(*), sum(amount) FROM (
    SELECT round(sum(price), 2) AS amount FROM sold GROUP BY age_group, club_member_status)
UNION ALL SELECT 'obj5_online_vs_store', count(*), sum(amount) FROM (
    SELECT round(sum(price), 2) AS amount FROM sold GROUP BY department_name, channel)
UNION ALL SELECT 'obj6_loyalty', count(*), sum(cents) / 100 FROM (
    SELECT (2 * sum(cents) + sign(sum(cents)) * count(*)) // (2 * count(*)) AS cents
    FROM buyers GROUP BY age_group, club_member_status)
