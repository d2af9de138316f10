SELECT CAST(hour(timestamp) AS INTEGER) AS hour_of_day, count(*) AS total_events,
       count(DISTINCT user_id) AS unique_users, sum(revenue) AS hourly_revenue,
       avg(revenue) AS avg_revenue_per_event
FROM ({{reports/week_events}})
GROUP BY hour_of_day
ORDER BY hour_of_day
