WITH staged AS (
    SELECT 'clean' AS stage, * FROM purchases UNION ALL BY NAME SELECT 'fact' AS stage, * FROM facts
),
checked(stage, column_name, id, price, is_orphan) AS (
    SELECT stage, 'article_id', article_id, price,
           article_id NOT IN (SELECT article_id FROM articles) FROM staged
    UNION ALL SELECT stage, 'customer_id', customer_id, price,
           customer_id NOT IN (SELECT customer_id FROM customers) FROM staged
    UNION ALL SELECT stage, 'transaction_date', transaction_date::VARCHAR, price,
           transaction_date NOT IN (SELECT date_id FROM days) FROM staged
)
SELECT stage, column_name, count(*) AS checked_rows, count(*) FILTER (is_orphan) AS orphan_rows,
       count(DISTINCT id) FILTER (is_orphan) AS orphan_keys,
       coalesce(sum(price) FILTER (is_orphan), 0)::DOUBLE AS orphan_revenue
FROM checked GROUP BY ALL
