WITH stored AS (
    SELECT event_id, (user_id, session_id, timestamp, event_type, product_id, category, price,
                      device_type, ad_campaign_id, revenue) AS fields
    FROM ({{sources/stored_events}})
), delivered AS (
    SELECT *, (user_id, session_id, timestamp, event_type, product_id, category, price,
               device_type, ad_campaign_id, revenue) AS fields
    FROM ({{sources/delivered_events}})
), judged AS (
    SELECT *, CASE WHEN event_id IS NULL THEN 'no_id'
                   WHEN NOT EXISTS (FROM stored s WHERE s.event_id = d.event_id) THEN 'new'
                   WHEN EXISTS (FROM stored s WHERE s.event_id = d.event_id
                                                AND s.fields IS NOT DISTINCT FROM d.fields)
                   THEN 'identical'
                   ELSE 'changed' END AS status
    FROM delivered d
)
SELECT delivery_date, status, count(*) AS row_count, count(DISTINCT event_id) AS event_ids,
       count(*) FILTER (date < delivery_date) AS late_rows, sum(revenue) AS revenue
FROM judged
GROUP BY delivery_date, status
