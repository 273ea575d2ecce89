SELECT 'dim_articles' AS table_name, 23 AS column_count, count(*) AS rows_before, 0::BIGINT AS rows_after
FROM articles
UNION ALL SELECT 'dim_customers', 8, count(*), 0 FROM customers
UNION ALL SELECT 'dim_date', 9, count(*), 0 FROM days
UNION ALL SELECT 'fact_sales', 7, count(*), 0 FROM facts
