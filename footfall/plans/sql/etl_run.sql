WITH totals AS (
    SELECT count(*) AS events,
           count(DISTINCT (user_id, session_id, date)) AS sessions,
           count(DISTINCT (product_id, category, date)) AS products,
           count(*) FILTER (event_type = 'purchase') AS purchases,
           sum(revenue) AS revenue
    FROM ({{sources/lake_events}})
    WHERE doc IS NOT NULL
)
SELECT unnest(['events', 'session_metrics', 'product_metrics']) AS table_name,
       unnest([events, sessions, products]) AS loaded_rows,
       events, purchases, revenue
FROM totals
