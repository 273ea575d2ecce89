WITH each_basket AS (
    SELECT month_start, count(*) AS units, count(DISTINCT article_id) AS different, sum(price) AS worth,
           if(count(DISTINCT channel_name) = 1, min(channel_name), 'Mixed') AS basket_channel
    FROM sales GROUP BY month_start, customer_id, transaction_date
)
SELECT month_start, basket_channel, count(*) AS baskets, sum(units) / count(*) AS avg_units,
       sum(different) / count(*) AS avg_articles, sum(worth)::DOUBLE / count(*) AS avg_value,
       count(*) FILTER (units = 1) AS single_unit_baskets, max(units) AS max_units
FROM each_basket GROUP BY ALL
