WITH amounts AS (
    SELECT category, is_current, unnest(['price', 'revenue']) AS column_name,
           unnest([price, revenue]) AS amount
    FROM ({{quality/current_and_baseline}})
), gaps AS (
    SELECT category, column_name,
           count(*) FILTER (is_current) OVER whole AS current_values,
           count(*) FILTER (NOT is_current) OVER whole AS reference_values,
           abs(count(*) FILTER (is_current) OVER so_far / current_values
               - count(*) FILTER (NOT is_current) OVER so_far / reference_values) AS gap
    FROM amounts
    WHERE category IS NOT NULL AND NOT isnan(amount)
    WINDOW whole AS (PARTITION BY category, column_name),
           so_far AS (PARTITION BY category, column_name ORDER BY amount)
)
SELECT category, column_name, current_values, reference_values, max(gap) AS ks_distance
FROM gaps
WHERE current_values > 0 AND reference_values > 0
GROUP BY ALL
