SELECT year, fashion_news_frequency, count(*) AS units, count(DISTINCT customer_id) AS unique_customers
FROM sales GROUP BY ALL
