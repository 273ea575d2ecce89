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
),
assessed AS (
    SELECT *,
           CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(TRY_CAST(cell AS DOUBLE)) THEN TRY_CAST(cell AS DOUBLE) END AS number,
           CASE WHEN source_name = 'transactions' THEN NULL
                WHEN column_name IN ('article_id', 'product_code') THEN 20
                WHEN column_name IN ('colour_group_code', 'index_code') THEN 10
                WHEN column_name = 'customer_id' THEN 80
                WHEN column_name IN ('prod_name', 'club_member_status', 'fashion_news_frequency',
                                     'postal_code') THEN 255
                WHEN column_name LIKE '%name' THEN 100 END AS longest
    FROM cells
),
findings AS (
    SELECT source_name, column_name, 'not_null' AS rule, count(*) - count(cell) AS violations
    FROM cells WHERE source_name <> 'transactions' AND column_name LIKE '%id' GROUP BY ALL
    UNION ALL SELECT 'articles', 'article_id', 'unique', count(article_id) - count(DISTINCT article_id)
    FROM article_rows WHERE origin = 'raw'
    UNION ALL SELECT 'customers', 'customer_id', 'unique', count(customer_id) - count(DISTINCT customer_id)
    FROM customer_rows WHERE origin = 'raw'
    UNION ALL SELECT source_name, column_name, 'length', count(*) FILTER (length(cell) > longest)
    FROM assessed WHERE longest IS NOT NULL GROUP BY ALL
    UNION ALL SELECT source_name, column_name, 'range', count(*) FILTER (CASE column_name
        WHEN 'price' THEN abs(number) >= 999999.99995
        WHEN 'sales_channel_rcd' THEN trunc(number) NOT BETWEEN -2147483648 AND 2147483647
        ELSE round(number) NOT BETWEEN -2147483648 AND 2147483647 END)
    FROM assessed WHERE column_name IN ('price', 'sales_channel_rcd') OR column_name LIKE '%no'
    GROUP BY ALL
)
FROM findings
