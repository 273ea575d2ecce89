SELECT 'age' AS column_name, written.age AS value, count(*) AS row_count,
       age_group
FROM raw_customers written JOIN customer_rows typed USING (line_no) WHERE origin = 'raw' GROUP BY ALL
