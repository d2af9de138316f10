WITH audiences AS (
    SELECT category, product_id,
           count(DISTINCT user_id) FILTER (date >= DATE '2024-02-26') AS users_now,
           count(DISTINCT user_id) FILTER (date < DATE '2024-02-26') AS users_before,
           users_now - users_before AS gain
    FROM ({{insights/period_events}})
    WHERE date >= DATE '2024-02-19' AND category IS NOT NULL AND product_id IS NOT NULL
    GROUP BY category, product_id
)
SELECT category, product_id,
       CAST(row_number() OVER (PARTITION BY category ORDER BY gain DESC, product_id) AS INTEGER)
           AS rank,
       users_now, users_before, gain, 100 * gain / nullif(users_before, 0) AS growth_pct
FROM audiences
WHERE gain > 0
QUALIFY rank <= 5
