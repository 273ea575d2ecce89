WITH contents(dimension, id, line_no, content) AS (
    SELECT 'articles', article_id, line_no,
           to_json(row(*COLUMNS(* EXCLUDE (origin, line_no, received_at))))
    FROM article_rows WHERE origin = 'raw'
    UNION ALL SELECT 'customers', customer_id, line_no,
           to_json(row(*COLUMNS(* EXCLUDE (origin, line_no, received_at))))
    FROM customer_rows WHERE origin = 'raw'
)
SELECT dimension, id, count(*) AS row_count, min(line_no) AS kept_line_no,
       count(DISTINCT content) AS variants
FROM contents WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
