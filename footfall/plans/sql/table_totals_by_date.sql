-- What the three tables hold per date when they are built from the rows of `loaded`.
SELECT unnest(['events', 'session_metrics', 'product_metrics']) AS table_name, date,
       unnest([count(*), count(DISTINCT (user_id, session_id)),
               count(DISTINCT (product_id, category))]) AS loaded_rows,
       count(*) AS events, count(*) FILTER (event_type = 'purchase') AS purchases,
       sum(revenue) AS revenue
FROM loaded
GROUP BY date
