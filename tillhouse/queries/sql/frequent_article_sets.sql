WITH twos AS (
    SELECT basket, [a.article_id, b.article_id] AS ids
    FROM basket_lines a JOIN basket_lines b USING (basket) WHERE a.article_id < b.article_id
    QUALIFY count(*) OVER (PARTITION BY a.article_id, b.article_id) >= 10
),
threes AS (
    SELECT basket, list_append(ids, article_id) AS ids
    FROM twos JOIN basket_lines USING (basket) WHERE article_id > twos.ids[2]
    QUALIFY count(*) OVER (PARTITION BY twos.ids, article_id) >= 10
),
fours AS (
    SELECT basket, list_append(ids, article_id) AS ids
    FROM threes JOIN basket_lines USING (basket) WHERE article_id > threes.ids[3]
    QUALIFY count(*) OVER (PARTITION BY threes.ids, article_id) >= 10
)
SELECT array_to_string(ids, '|') AS article_ids, len(ids)::INTEGER AS set_size, count(*) AS baskets
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours) GROUP BY ids
