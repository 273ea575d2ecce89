SELECT transaction_date, count(DISTINCT t_dat) AS spellings, count(*) AS row_count
FROM raw_transactions JOIN transaction_rows USING (line_no)
WHERE origin = 'raw' AND transaction_date IS NOT NULL GROUP BY ALL
