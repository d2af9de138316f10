WITH versions AS (
    SELECT * FROM ({{sources/stored_events}})
    UNION ALL BY NAME
    SELECT * FROM ({{sources/delivered_events}})
)
SELECT * EXCLUDE (location, date, delivery_date),
       CASE count(received_at) OVER same_id WHEN 0 THEN 'kept'
                                            WHEN count(*) OVER same_id THEN 'inserted'
                                            ELSE 'updated' END AS action
FROM versions
WHERE event_id IS NOT NULL
WINDOW same_id AS (PARTITION BY event_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY received_at DESC, user_id DESC, session_id DESC, timestamp DESC, event_type DESC,
             product_id DESC, category DESC, price DESC, device_type DESC, ad_campaign_id DESC,
             revenue DESC)
