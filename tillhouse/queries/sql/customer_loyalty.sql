WITH buyers AS (
    SELECT customer_id, count(*) AS units, (round(sum(price), 2) * 100)::BIGINT AS cents
    FROM facts GROUP BY ALL
)
SELECT age_group, club_member_status, count(*) AS total_customers,
       (200 * sum(units) + count(*)) // (2 * count(*)) / 100 AS avg_purchases,
       (2 * sum(cents) + sign(sum(cents)) * count(*)) // (2 * count(*)) / 100 AS avg_lifetime_value,
       count(*) FILTER (units > 1) AS repeat_buyers, count(*) FILTER (units > 5) AS loyal_buyers
FROM buyers JOIN customers USING (customer_id) GROUP BY ALL ORDER BY 5 DESC, 1, 2
