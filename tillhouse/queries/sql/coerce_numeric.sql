SELECT 'fn' AS column_name, written.fn AS value, count(*) AS row_count,
       typed.fn AS number
FROM raw_customers written JOIN customer_rows typed USING (line_no) WHERE origin = 'raw' GROUP BY ALL
UNION ALL
SELECT 'active' AS column_name, written.active AS value, count(*) AS row_count,
       typed.active AS number
FROM raw_customers written JOIN customer_rows typed USING (line_no) WHERE origin = 'raw' GROUP BY ALL
UNION ALL
SELECT 'age' AS column_name, written.age AS value, count(*) AS row_count,
       typed.age AS number
FROM raw_customers written JOIN customer_rows typed USING (line_no) WHERE origin = 'raw' GROUP BY ALL
