SELECT 'price' AS column_name, written.price AS value, count(*) AS row_count,
       typed.price
FROM raw_transactions written JOIN transaction_rows typed USING (line_no) WHERE origin = 'raw' GROUP BY ALL
