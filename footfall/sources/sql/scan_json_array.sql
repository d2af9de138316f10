SELECT file_name, CAST(position AS INTEGER) AS position, event_id, user_id, session_id, timestamp,
       event_type, product_id, category, price, device_type, ad_campaign_id, revenue,
       country, city, ip_address
FROM ({{sources/export_events}})
