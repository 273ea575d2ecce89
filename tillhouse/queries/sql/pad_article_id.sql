SELECT 'article_id' AS column_name, written.article_id AS value, count(*) AS row_count,
       typed.article_id
FROM raw_transactions written JOIN transaction_rows typed USING (line_no) WHERE origin = 'raw' GROUP BY ALL
