SELECT age_group, section_name, count(*) AS units, count(DISTINCT customer_id) AS buyers,
       count(*) / sum(count(*)) OVER (PARTITION BY age_group) AS unit_share,
       unit_share / (sum(count(*)) OVER (PARTITION BY section_name) / sum(count(*)) OVER ()) AS lift
FROM sales GROUP BY age_group, section_name
