SELECT user_id, session_id, date,
       count(*) AS total_events,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       sum(revenue) AS session_revenue,
       count(DISTINCT product_id) AS unique_products_viewed,
       first(device_type ORDER BY timestamp, device_type NULLS FIRST) AS device_type
FROM ({{sources/stored_events}})
GROUP BY user_id, session_id, date
