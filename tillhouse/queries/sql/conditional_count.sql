SELECT department_name, count(*) AS units, count(*) FILTER (price < 0) AS refunds FROM sales GROUP BY ALL
