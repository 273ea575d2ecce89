SELECT column_name, value, count(*) AS row_count,
       if(NOT list_contains((FROM missing), value), value, 'Unknown') AS label
FROM raw_customers
UNPIVOT INCLUDE NULLS (value FOR column_name IN (club_member_status, fashion_news_frequency))
GROUP BY column_name, value
