SELECT 'dim_articles' AS table_name, unnest(['read', 'cleaned']) AS stage, count(*) AS row_count
FROM raw_articles
UNION ALL SELECT 'dim_articles', 'loaded', count(*) FROM articles
UNION ALL SELECT 'dim_customers', unnest(['read', 'cleaned']), count(*) FROM raw_customers
UNION ALL SELECT 'dim_customers', 'loaded', count(*) FROM customers
UNION ALL SELECT 'dim_date', 'loaded', count(*) FROM days
UNION ALL SELECT 'fact_sales', 'read', count(*) FROM raw_transactions
UNION ALL SELECT 'fact_sales', 'cleaned', count(*) FROM purchases
UNION ALL SELECT 'fact_sales', unnest(['valid', 'loaded']), count(*) FROM facts
