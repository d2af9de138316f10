WITH taken AS (
    SELECT * FROM ({{sources/stored_events}})
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND product_id IS NOT NULL
      AND timestamp IS NOT NULL
), items AS (
    SELECT user_id, session_id, product_id, min(timestamp) AS carted_at, max(price) AS value
    FROM taken
    WHERE event_type = 'add_to_cart'
    GROUP BY ALL
), outcomes AS (
    SELECT i.product_id, i.value,
           CASE WHEN bool_or(p.session_id = i.session_id) THEN 'bought'
                WHEN bool_or(p.timestamp <= carted_at + INTERVAL 168 HOUR) THEN 'recovered'
                ELSE 'abandoned' END AS outcome
    FROM items AS i
    LEFT JOIN (FROM taken WHERE event_type = 'purchase') AS p
           ON p.user_id = i.user_id AND p.product_id = i.product_id AND p.timestamp >= carted_at
    GROUP BY i.user_id, i.session_id, i.product_id, i.value
)
SELECT product_id, count(*) AS cart_items, count(*) FILTER (outcome = 'bought') AS bought,
       count(*) FILTER (outcome = 'recovered') AS recovered,
       count(*) FILTER (outcome = 'abandoned') AS abandoned,
       coalesce(sum(value) FILTER (outcome = 'abandoned'), 0) AS abandoned_value,
       abandoned / cart_items AS abandonment_rate
FROM outcomes
GROUP BY product_id
