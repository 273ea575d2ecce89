WITH cells AS (
    SELECT 'articles' AS source_name, *
    FROM (SELECT * EXCLUDE (origin, received_at, season_code) FROM article_text WHERE origin = 'raw')
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL SELECT 'customers', *
    FROM (SELECT * EXCLUDE (origin, received_at, signup_source) FROM customer_text WHERE origin = 'raw')
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL SELECT 'transactions', *
    FROM (SELECT * EXCLUDE (origin, received_at) FROM transaction_text WHERE origin = 'raw')
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
)
SELECT source_name, column_name, count(*) AS row_count, count(*) - count(cell) AS missing_count,
       count(DISTINCT cell) AS distinct_count, coalesce(max(length(cell)), 0)::INTEGER AS max_length,
       coalesce(sum(length(cell)), 0)::BIGINT AS total_length
FROM cells GROUP BY ALL
