SELECT ad_campaign_id,
       time_bucket(INTERVAL 15 MINUTE, timestamp) - to_minutes(earlier) AS window_start,
       count(*) AS interactions, count(*) FILTER (event_type = 'ad_click') AS ad_clicks,
       count(*) FILTER (event_type = 'purchase') AS conversions, sum(revenue) AS revenue
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM ({{sources/stored_events}}))
WHERE ad_campaign_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY ad_campaign_id, window_start
