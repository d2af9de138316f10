WITH runs AS (
    SELECT CAST(modified_at AS DATE) AS run_date,
           unnest(['events', 'session_metrics', 'product_metrics']) AS table_name,
           count(*) AS new_files, count(*) - count(doc) AS rejected_files,
           unnest([count(doc),
                   count(DISTINCT (user_id, session_id, date)) FILTER (doc IS NOT NULL),
                   count(DISTINCT (product_id, category, date)) FILTER (doc IS NOT NULL)])
               AS loaded_rows,
           sum(revenue) AS revenue
    FROM ({{sources/lake_events}})
    GROUP BY run_date
)
SELECT *, CAST(sum(loaded_rows) OVER (PARTITION BY table_name ORDER BY run_date) AS BIGINT)
              AS table_rows
FROM runs
