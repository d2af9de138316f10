SELECT * EXCLUDE (location, date), count(*) OVER (PARTITION BY event_id) AS copies
FROM ({{sources/stored_events}})
WHERE event_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY timestamp, user_id, session_id, event_type, product_id, category, price, device_type,
             ad_campaign_id, revenue)
