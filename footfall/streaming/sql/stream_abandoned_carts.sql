WITH taken AS (
    SELECT * FROM ({{sources/stored_events}})
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND timestamp IS NOT NULL
), additions AS (
    SELECT user_id, product_id, timestamp AS carted_at, timestamp + INTERVAL 60 MINUTE AS due_at,
           max(price) AS price
    FROM taken
    WHERE event_type = 'add_to_cart'
    GROUP BY ALL
)
SELECT * FROM additions AS a
WHERE NOT EXISTS (FROM taken AS p
                  WHERE p.event_type = 'purchase' AND p.user_id = a.user_id
                    AND p.product_id = a.product_id AND p.timestamp BETWEEN carted_at AND due_at)
