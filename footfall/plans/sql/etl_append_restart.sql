WITH totals AS (
    SELECT delivery_date, count(*) AS events,
           count(DISTINCT (user_id, session_id, date)) AS sessions,
           count(DISTINCT (product_id, category, date)) AS products,
           sum(revenue) AS revenue
    FROM ({{sources/delivered_events}})
    GROUP BY delivery_date
)
SELECT delivery_date,
       unnest(['events', 'session_metrics', 'product_metrics']) AS table_name,
       unnest([events, sessions, products]) AS loaded_rows,
       events, revenue
FROM totals
