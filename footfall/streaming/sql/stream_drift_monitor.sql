WITH delivered AS (
    SELECT *, delivery_date AS day, true AS is_current FROM ({{sources/delivered_events}})
), sides AS (
    FROM delivered
    UNION ALL BY NAME
    SELECT *, unnest((SELECT list(DISTINCT day) FROM delivered)) AS day, false AS is_current
    FROM ({{sources/stored_events}})
)
SELECT day AS delivery_date, metric, value FROM ({{quality/drift_by_date}})
