-- The daily report on the events in `facts`, from 30 days before 2024-03-03 on.
SELECT date, count(DISTINCT user_id) AS daily_active_users, sum(revenue) AS total_revenue,
       count(*) FILTER (event_type = 'purchase') AS total_purchases,
       count(*) FILTER (event_type = 'page_view') AS total_page_views,
       round(10000 * total_purchases / nullif(total_page_views, 0)) / 100 AS conversion_rate_pct
FROM facts
WHERE date >= DATE '2024-02-02'
GROUP BY date
ORDER BY date DESC
