FROM raw_articles WHERE false
UNION ALL BY NAME
SELECT * EXCLUDE (received_at), 'Unknown' AS perceived_colour_master_name, 'Unknown' AS section_no
FROM new_articles
