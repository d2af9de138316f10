SELECT event_id, user_id, session_id, timestamp, event_type, product_id, category, price,
       device_type, ad_campaign_id, revenue, date,
       CAST(hour(timestamp) AS INTEGER) AS hour,
       CAST(event_type IS NOT DISTINCT FROM 'purchase' AS INTEGER) AS is_purchase,
       CAST(ad_campaign_id IS NOT NULL AS INTEGER) AS is_ad_driven
FROM ({{sources/stored_events}})
