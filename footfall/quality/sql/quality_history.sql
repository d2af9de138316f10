WITH verdicts AS (
    SELECT delivery_date, unnest(map_entries({{quality/rule_verdicts}}), recursive := true)
    FROM ({{sources/delivered_events}})
), results AS (
    SELECT delivery_date, key AS rule, count(value) AS evaluated_rows,
           count(*) FILTER (NOT value) AS unexpected_count,
           100 * unexpected_count / nullif(evaluated_rows, 0) AS unexpected_pct,
           unexpected_count = 0 AS success
    FROM verdicts
    GROUP BY delivery_date, key
)
SELECT *, CASE WHEN success AND NOT lag(success) OVER deliveries THEN 'recovered'
               WHEN NOT success AND lag(success) OVER deliveries THEN 'broke' END AS change
FROM results
WINDOW deliveries AS (PARTITION BY rule ORDER BY delivery_date)
