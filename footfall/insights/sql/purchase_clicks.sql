-- Each numbered purchase with every campaign click of the week before it, or with none.
SELECT p.*, c.ad_campaign_id, c.clicked_at
FROM (SELECT row_number() OVER () AS purchase, event_id, user_id, timestamp, revenue
      FROM ({{sources/stored_events}})
      WHERE event_type = 'purchase') AS p
LEFT JOIN (FROM ({{insights/distinct_clicks}}) WHERE ad_campaign_id IS NOT NULL) AS c
       ON c.user_id = p.user_id AND clicked_at BETWEEN timestamp - INTERVAL 168 HOUR AND timestamp
