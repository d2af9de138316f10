SELECT column_name, value,
       count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (NOT is_current) AS reference_rows,
       current_rows / nullif(sum(current_rows) OVER whole, 0) AS current_share,
       reference_rows / nullif(sum(reference_rows) OVER whole, 0) AS reference_share,
       CASE WHEN reference_rows = 0 THEN 'new' WHEN current_rows = 0 THEN 'gone'
            ELSE 'common' END AS status
FROM (SELECT is_current, unnest(['event_type', 'category']) AS column_name,
             unnest([event_type, category]) AS value
      FROM ({{quality/current_and_baseline}}))
WHERE value IS NOT NULL
GROUP BY column_name, value
WINDOW whole AS (PARTITION BY column_name)
