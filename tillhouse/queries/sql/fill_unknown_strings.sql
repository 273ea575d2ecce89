SELECT column_name, value, count(*) AS row_count,
       if(NOT list_contains((FROM missing), value), value, 'Unknown') AS label
FROM raw_articles
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('_(code|name|desc)$')))
GROUP BY column_name, value
