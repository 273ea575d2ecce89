WITH latest AS (
    SELECT * EXCLUDE (origin, line_no, received_at) FROM article_rows
    WHERE origin = 'new' AND article_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY received_at DESC, line_no DESC) = 1
),
changed AS (
    SELECT latest.* REPLACE (articles.perceived_colour_master_name AS perceived_colour_master_name,
                             articles.section_no AS section_no)
    FROM latest LEFT JOIN articles USING (article_id)
    EXCEPT FROM articles
)
SELECT *, if(article_id IN (SELECT article_id FROM articles), 'updated', 'inserted') AS outcome
FROM changed
UNION ALL SELECT *, 'unchanged' FROM articles ANTI JOIN changed USING (article_id)
