WITH profiles AS (
    SELECT customer_id, age_group, origin = 'raw' AS from_start, received_at AS arrived_at
    FROM customer_rows
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY received_at NULLS FIRST, line_no) = 1
),
assessed AS (
    SELECT *, CASE WHEN from_start OR arrived_at <= received_at THEN 'known'
                   WHEN arrived_at <= received_at + INTERVAL 72 HOUR THEN 'waited'
                   ELSE 'unmatched' END AS status
    FROM messages LEFT JOIN profiles USING (customer_id)
)
SELECT message_id, customer_id, status, if(status = 'unmatched', NULL, age_group) AS age_group,
       CASE status WHEN 'known' THEN 0
            WHEN 'waited' THEN (epoch_us(arrived_at) - epoch_us(received_at)) // 1000000
       END AS wait_seconds
FROM assessed
