WITH sides AS (SELECT *, 0 AS day FROM ({{quality/current_and_baseline}}))
SELECT metric, value FROM ({{quality/drift_by_date}})
