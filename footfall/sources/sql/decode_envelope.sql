SELECT sequence_number, partition_key, arrived_at, event_id, user_id, session_id, timestamp,
       event_type, product_id, category, price, device_type, ad_campaign_id, revenue,
       country, city, ip_address
FROM ({{sources/record_events}})
WHERE doc IS NOT NULL
