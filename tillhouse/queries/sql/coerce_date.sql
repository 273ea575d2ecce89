SELECT 't_dat' AS column_name, written.t_dat AS value, count(*) AS row_count,
       transaction_date
FROM raw_transactions written JOIN transaction_rows typed USING (line_no) WHERE origin = 'raw' GROUP BY ALL
