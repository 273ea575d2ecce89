WITH offered(dimension, line_no, id, kept_origin, kept_line_no, stored_label) AS (
    SELECT 'articles', sent.line_no, article_id, kept.origin, kept.line_no, kept.prod_name
    FROM article_rows sent LEFT JOIN merged_articles kept USING (article_id)
    WHERE sent.origin = 'new'
    UNION ALL
    SELECT 'customers', sent.line_no, customer_id, kept.origin, kept.line_no, kept.club_member_status
    FROM customer_rows sent LEFT JOIN merged_customers kept USING (customer_id)
    WHERE sent.origin = 'new'
)
SELECT dimension, line_no, id,
       CASE WHEN id IS NULL THEN 'no_id' WHEN kept_origin = 'raw' THEN 'existing'
            WHEN kept_line_no = line_no THEN 'inserted' ELSE 'repeated' END AS outcome,
       stored_label
FROM offered
