WITH verdicts AS (
    SELECT unnest(map_entries({{quality/rule_verdicts}}), recursive := true)
    FROM ({{sources/stored_events}})
)
SELECT key AS rule, regexp_replace(key, '_(not_null|in_set|in_range)$', '') AS column_name,
       count(value) AS evaluated_rows, count(*) FILTER (NOT value) AS unexpected_count,
       unexpected_count = 0 AS success, bool_and(success) OVER () AS suite_success
FROM verdicts
GROUP BY key
