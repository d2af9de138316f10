SELECT object_key, event_id, user_id, session_id, timestamp, event_type, product_id, category,
       price, device_type, ad_campaign_id, revenue, doc IS NULL AS is_corrupt
FROM ({{sources/lake_events}})
