SELECT device_type, count(DISTINCT user_id) AS unique_users, avg(revenue) AS avg_revenue_per_user,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       count(*) FILTER (event_type = 'page_view') AS page_views,
       round(10000 * purchases / nullif(page_views, 0)) / 100 AS conversion_rate
FROM ({{reports/week_events}})
GROUP BY device_type
ORDER BY avg_revenue_per_user DESC NULLS LAST, device_type
