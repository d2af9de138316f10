WITH openings AS (
    SELECT event_type, ad_campaign_id, device_type,
           (epoch_us(max(timestamp) OVER whole) - epoch_us(timestamp)) / 1e6 AS seconds,
           bool_or(event_type = 'purchase') OVER whole AS purchased,
           sum(revenue) OVER whole AS paid
    FROM ({{sources/stored_events}})
    WHERE session_id <> ''
    WINDOW whole AS (PARTITION BY session_id)
    QUALIFY row_number() OVER (whole ORDER BY timestamp NULLS LAST, event_type NULLS FIRST,
                               ad_campaign_id NULLS FIRST, device_type NULLS FIRST) = 1
)
SELECT event_type, ad_campaign_id, device_type, count(*) AS sessions,
       count(*) FILTER (coalesce(seconds, 0) = 0) / count(*) AS bounce_rate,
       count(*) FILTER (purchased) / count(*) AS purchase_rate,
       avg(seconds) AS mean_seconds, sum(paid) AS revenue
FROM openings
GROUP BY ALL
