SELECT location.country AS country, device_type, count(DISTINCT user_id) AS unique_users,
       count(DISTINCT location.city) AS cities, sum(revenue) AS total_revenue,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       count(*) FILTER (event_type = 'page_view') AS page_views,
       round(10000 * purchases / nullif(page_views, 0)) / 100 AS conversion_rate
FROM ({{reports/week_events}})
GROUP BY country, device_type
