WITH rules AS ({{quality/quality_suite}})
SELECT bool_and(success) AS success, CAST(count(*) AS INTEGER) AS evaluated_rules,
       CAST(count(*) FILTER (NOT success) AS INTEGER) AS failed_rules,
       100 * count(*) FILTER (success) / count(*) AS success_pct,
       coalesce(string_agg(rule, ',' ORDER BY rule) FILTER (NOT success), '') AS failed_names,
       (SELECT count(*) FROM store_events) AS checked_rows,
       (SELECT count(*) FROM ({{quality/quality_quarantine}})) AS bad_rows
FROM rules
