SELECT event_id, user_id, timestamp, revenue, ad_campaign_id AS credited_campaign, clicked_at
FROM ({{insights/purchase_clicks}})
QUALIFY row_number() OVER (PARTITION BY purchase ORDER BY clicked_at DESC, ad_campaign_id) = 1
