WITH loaded AS (
    SELECT *, 1 AS batch FROM ({{sources/stored_events}})
    UNION ALL BY NAME
    SELECT *, 2 AS batch FROM ({{sources/delivered_events}})
), shared_dates AS (
    SELECT date,
           [count(DISTINCT (user_id, session_id, batch)),
            count(DISTINCT (product_id, category, batch))] AS apart,
           [count(DISTINCT (user_id, session_id)),
            count(DISTINCT (product_id, category))] AS together
    FROM loaded
    GROUP BY date
    HAVING count(DISTINCT batch) = 2
)
SELECT unnest(['session_metrics', 'product_metrics']) AS table_name, date,
       unnest(apart) AS rows_before, unnest(together) AS rows_after
FROM shared_dates
