WITH taken AS (
    SELECT * FROM ({{sources/stored_events}}) WHERE event_id IS NOT NULL AND session_id <> ''
)
SELECT DISTINCT session_id, c.event_id AS click_id, c.timestamp AS clicked_at, c.ad_campaign_id,
       p.event_id AS purchase_id, p.timestamp AS purchased_at, p.revenue
FROM taken AS c JOIN taken AS p USING (session_id)
WHERE c.event_type = 'ad_click' AND c.ad_campaign_id IS NOT NULL AND p.event_type = 'purchase'
  AND p.timestamp BETWEEN c.timestamp AND c.timestamp + INTERVAL 30 MINUTE
