-- One row per stored event and column, with the value as text, as a number or as an instant.
SELECT unnest(['event_id', 'user_id', 'session_id', 'event_type', 'product_id', 'category',
               'device_type', 'ad_campaign_id', 'location.country', 'location.city',
               'location.ip_address']) AS column_name,
       'text' AS kind,
       unnest([event_id, user_id, session_id, event_type, product_id, category, device_type,
               ad_campaign_id, location.country, location.city, location.ip_address]) AS text
FROM store_events
UNION ALL BY NAME
SELECT unnest(['price', 'revenue']) AS column_name, 'number' AS kind,
       unnest([if(isnan(price), NULL, price), if(isnan(revenue), NULL, revenue)]) AS number
FROM store_events
UNION ALL BY NAME
SELECT 'timestamp' AS column_name, 'instant' AS kind, timestamp AS instant
FROM ({{sources/stored_events}})
