-- The distinct ad clicks that have a user and a time; their campaign may be null.
SELECT DISTINCT user_id, timestamp AS clicked_at, ad_campaign_id
FROM ({{sources/stored_events}})
WHERE event_type = 'ad_click' AND user_id IS NOT NULL AND timestamp IS NOT NULL
