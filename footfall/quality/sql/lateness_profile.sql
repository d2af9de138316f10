WITH outcomes AS (
    SELECT unnest([1, 10, 60, 360, 1440, 4320]) AS wait_minutes, event_type, revenue,
           (epoch_us(arrived_at) - epoch_us(timestamp)) / 60e6 AS minutes_late
    FROM ({{streaming/landed_events}})
)
SELECT wait_minutes, count(*) FILTER (minutes_late > wait_minutes) AS missed_events,
       missed_events / count(*) AS missed_share,
       count(*) FILTER (minutes_late > wait_minutes AND event_type = 'purchase')
           AS missed_purchases,
       coalesce(sum(revenue) FILTER (minutes_late > wait_minutes), 0) AS missed_revenue
FROM outcomes
GROUP BY wait_minutes
