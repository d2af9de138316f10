SELECT CASE WHEN timestamp IS NULL THEN 'quarantine' ELSE 'lake' END AS area,
       strftime(timestamp, 'year=%Y/month=%m/day=%d/hour=%H') AS folder,
       event_id, user_id, session_id, timestamp, event_type, product_id, category,
       CASE WHEN isfinite(price) THEN price END AS price, device_type, ad_campaign_id,
       CASE WHEN isfinite(revenue) THEN revenue END AS revenue,
       location.country, location.city, location.ip_address
FROM ({{sources/stored_events}})
WHERE user_id <> ''
