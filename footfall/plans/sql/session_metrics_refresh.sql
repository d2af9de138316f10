WITH together AS (
    SELECT * FROM ({{sources/stored_events}})
    UNION ALL BY NAME
    SELECT * FROM ({{sources/delivered_events}}) ANTI JOIN store_events USING (event_id)
)
SELECT user_id, session_id, date,
       count(*) AS total_events,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       sum(revenue) AS session_revenue,
       count(DISTINCT product_id) AS unique_products_viewed,
       first(device_type ORDER BY timestamp, device_type NULLS FIRST) AS device_type,
       count(received_at) AS added_events
FROM together
GROUP BY user_id, session_id, date
