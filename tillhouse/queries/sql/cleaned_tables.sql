-- The cleaned sources and the star schema, as common table expressions for the other files here.
-- "origin" tells rows of the raw tables from new rows and from messages of the feed.
WITH missing AS (
    SELECT ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
            '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'] AS tokens
),
article_text AS (
    SELECT origin, line_no, received_at,
           CASE WHEN NOT list_contains((FROM missing), COLUMNS(* EXCLUDE (origin, line_no, received_at)))
                THEN COLUMNS(* EXCLUDE (origin, line_no, received_at)) END
    FROM (SELECT 'raw' AS origin, * FROM raw_articles
          UNION ALL BY NAME SELECT 'new' AS origin, * FROM new_articles)
),
customer_text AS (
    SELECT origin, line_no, received_at,
           CASE WHEN NOT list_contains((FROM missing), COLUMNS(* EXCLUDE (origin, line_no, received_at)))
                THEN COLUMNS(* EXCLUDE (origin, line_no, received_at)) END
    FROM (SELECT 'raw' AS origin, * FROM raw_customers
          UNION ALL BY NAME SELECT 'new' AS origin, * FROM new_customers)
),
transaction_text AS (
    SELECT origin, line_no, received_at,
           CASE WHEN NOT list_contains((FROM missing), COLUMNS(* EXCLUDE (origin, line_no, received_at)))
                THEN COLUMNS(* EXCLUDE (origin, line_no, received_at)) END
    FROM (SELECT 'raw' AS origin, * FROM raw_transactions
          UNION ALL BY NAME SELECT 'new' AS origin, * EXCLUDE (till_code) FROM new_transactions
          UNION ALL BY NAME
          SELECT DISTINCT 'feed' AS origin, message_id AS line_no, * EXCLUDE (message_id)
          FROM transaction_feed)
),
article_values AS (
    SELECT origin, line_no AS line, received_at,
           regexp_replace(article_id, '^([+-]?)', '\1' || repeat('0', 10 - length(article_id)))
               AS article_id,
           coalesce(COLUMNS('_(code|name|desc)$'), 'Unknown'),
           CASE WHEN regexp_full_match(COLUMNS('(type|appearance|department|group|section)_no$'),
                                       ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN TRY_CAST(round(TRY_CAST(COLUMNS('(type|appearance|department|group|section)_no$')
                                             AS DECIMAL(38, 20))) AS INTEGER) END
    FROM article_text
),
article_rows AS (
    SELECT origin, line AS line_no, received_at, article_id, product_code, prod_name,
           product_type_no, product_type_name, product_group_name, graphical_appearance_no,
           graphical_appearance_name, colour_group_code, colour_group_name,
           perceived_colour_value_name,
           if(origin = 'raw', perceived_colour_master_name, NULL) AS perceived_colour_master_name,
           department_no, department_name, index_code, index_name, index_group_no, index_group_name,
           section_no, section_name, garment_group_no, garment_group_name, detail_desc
    FROM article_values
),
customer_values AS (
    SELECT * EXCLUDE (fn, active, age),
           CASE WHEN regexp_full_match(COLUMNS('^(fn|active|age)$'),
                                       ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(TRY_CAST(COLUMNS('^(fn|active|age)$') AS DOUBLE))
                THEN TRY_CAST(COLUMNS('^(fn|active|age)$') AS DOUBLE) END
    FROM customer_text
),
customer_rows AS (
    SELECT origin, line_no, received_at, customer_id, fn, active,
           coalesce(club_member_status, 'Unknown') AS club_member_status,
           coalesce(fashion_news_frequency, 'Unknown') AS fashion_news_frequency,
           age, postal_code,
           CASE WHEN age >= 55 THEN '55+' WHEN age >= 45 THEN '45-54' WHEN age >= 35 THEN '35-44'
                WHEN age >= 25 THEN '25-34' WHEN age >= 18 THEN '18-24' WHEN age < 18 THEN 'Under 18'
                ELSE 'Unknown' END AS age_group
    FROM customer_values
),
transaction_values AS (
    SELECT * EXCLUDE (price, sales_channel_rcd),
           CASE WHEN regexp_full_match(COLUMNS('^(price|sales_channel_rcd)$'),
                                       ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN TRY_CAST(COLUMNS('^(price|sales_channel_rcd)$') AS DECIMAL(38, 26)) END
    FROM transaction_text
),
transaction_rows AS (
    SELECT origin, line_no, received_at, customer_id,
           regexp_replace(article_id, '^([+-]?)', '\1' || repeat('0', 10 - length(article_id)))
               AS article_id,
           CASE WHEN ltrim(t_dat, ' ') NOT LIKE '0000%' THEN TRY_CAST(
               regexp_extract(t_dat, '^ *([0-9]{4}-[0-9]{2}-[0-9]{2})($|[ T])', 1) AS DATE
           ) END AS transaction_date,
           TRY_CAST(round(price, 4) AS DECIMAL(10, 4)) AS price,
           TRY_CAST(trunc(sales_channel_rcd) AS INTEGER) AS sales_channel,
           'transactions_train.csv' AS source_file
    FROM transaction_values
),
complete_rows AS (
    FROM transaction_rows
    WHERE COLUMNS('^(customer_id|article_id|transaction_date|price)$') IS NOT NULL
),
purchases AS (SELECT * EXCLUDE (origin, received_at) FROM complete_rows WHERE origin = 'raw'),
messages AS (SELECT line_no AS message_id, * FROM complete_rows WHERE origin = 'feed'),
-- The first row of each id, raw rows before new ones.
merged_articles AS (
    FROM article_rows WHERE article_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY origin DESC, line_no) = 1
),
merged_customers AS (
    FROM customer_rows WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY origin DESC, line_no) = 1
),
articles AS (
    SELECT * EXCLUDE (origin, line_no, received_at) FROM merged_articles WHERE origin = 'raw'
),
customers AS (
    SELECT * EXCLUDE (origin, line_no, received_at) FROM merged_customers WHERE origin = 'raw'
),
days AS (
    SELECT date_id, year(date_id)::INTEGER AS year, quarter(date_id)::INTEGER AS quarter,
           month(date_id)::INTEGER AS month, monthname(date_id) AS month_name,
           strftime(date_id, '%W')::INTEGER AS week, (isodow(date_id) - 1)::INTEGER AS day_of_week,
           dayname(date_id) AS day_name, isodow(date_id) > 5 AS is_weekend
    FROM (SELECT DISTINCT transaction_date AS date_id FROM purchases)
),
facts AS (
    SELECT row_number() OVER (ORDER BY line_no) AS sale_id, *
    FROM purchases SEMI JOIN articles USING (article_id) SEMI JOIN customers USING (customer_id)
),
added_facts AS (
    SELECT (SELECT count(*) FROM facts) + row_number() OVER (ORDER BY line_no) AS sale_id,
           * EXCLUDE (origin, received_at)
    FROM (FROM complete_rows WHERE origin = 'new')
    WHERE article_id IN (SELECT article_id FROM merged_articles)
      AND customer_id IN (SELECT customer_id FROM merged_customers)
),
-- "ticks" is the price in ten-thousandths, for exact means by integer division.
sales AS (
    SELECT *, date_trunc('month', transaction_date)::DATE AS month_start,
           (price::DECIMAL(18, 4) * 10000)::BIGINT AS ticks,
           coalesce(MAP {1: 'Online', 2: 'In-Store'}[sales_channel], 'Unknown') AS channel_name
    FROM facts JOIN articles USING (article_id) JOIN customers USING (customer_id)
    JOIN days ON date_id = transaction_date
),
basket_lines AS (
    SELECT *, count(*) OVER (PARTITION BY article_id) AS support
    FROM (SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, transaction_date) AS basket,
                 article_id FROM facts)
),
article_pairs AS (
    SELECT a.article_id AS article_a, b.article_id AS article_b, count(*) AS shared,
           a.support AS support_a, b.support AS support_b
    FROM basket_lines a JOIN basket_lines b ON a.basket = b.basket AND a.article_id < b.article_id
    GROUP BY ALL
),
profile_changes AS (
    FROM (SELECT customer_id, age_group, club_member_status, NULL::DATE AS valid_from FROM customers
          UNION ALL
          SELECT customer_id, age_group, club_member_status, received_at::DATE FROM customer_rows
          WHERE origin = 'new' AND customer_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY customer_id, received_at::DATE
                                     ORDER BY received_at DESC, line_no DESC) = 1)
    QUALIFY [age_group, club_member_status] IS DISTINCT FROM lag([age_group, club_member_status])
            OVER (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
),
versions AS (
    SELECT customer_id, (row_number() OVER in_time)::INTEGER AS version_no, age_group,
           club_member_status, valid_from, lead(valid_from) OVER in_time AS valid_to
    FROM profile_changes
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
)
