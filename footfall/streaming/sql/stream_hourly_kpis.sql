SELECT date_trunc('hour', timestamp) AS hour_start, count(*) AS events,
       count(DISTINCT user_id) AS active_users,
       count(*) FILTER (event_type = 'page_view') AS page_views,
       count(*) FILTER (event_type = 'purchase') AS purchases, sum(revenue) AS revenue,
       round(10000 * purchases / nullif(page_views, 0)) / 100 AS conversion_rate_pct
FROM ({{streaming/landed_events}})
GROUP BY hour_start
