SELECT year, quarter, index_group_name, channel_name, count(*) AS units FROM sales GROUP BY ALL
