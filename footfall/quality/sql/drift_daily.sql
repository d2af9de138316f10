WITH sides AS (
    SELECT *, date + CAST(ahead AS INTEGER) AS day, ahead = 0 AS is_current
    FROM (SELECT *, unnest(range(8)) AS ahead FROM ({{sources/stored_events}}))
    WHERE date IS NOT NULL
)
SELECT day AS date, metric, value FROM ({{quality/drift_by_date}})
