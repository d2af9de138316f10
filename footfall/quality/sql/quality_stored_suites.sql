WITH cells AS (
    SELECT *, text IS NOT NULL OR number IS NOT NULL OR instant IS NOT NULL AS given
    FROM ({{quality/event_cells}})
    UNION ALL BY NAME
    SELECT 'location' AS column_name, 'struct' AS kind, location IS NOT NULL AS given
    FROM store_events
), applicable AS (
    SELECT *
    FROM quality_rules JOIN cells USING (column_name)
    WHERE rule_kind = 'not_null'
       OR rule_kind = 'in_set' AND kind = 'text' AND value_set IS NOT NULL
       OR rule_kind = 'between' AND list_bool_and([
              CASE kind WHEN 'number' THEN TRY_CAST(bound AS DOUBLE) IS NOT NULL
                        WHEN 'instant' THEN TRY_CAST(bound AS TIMESTAMP) IS NOT NULL
                        ELSE false END
              FOR bound IN [min_value, max_value] IF bound IS NOT NULL])
), counted AS (
    SELECT rule_id, count(*) FILTER (rule_kind = 'not_null' OR given) AS evaluated_rows,
           count(*) FILTER (CASE rule_kind
               WHEN 'not_null' THEN NOT given
               WHEN 'in_set' THEN given AND NOT list_contains(value_set, text)
               ELSE number < TRY_CAST(min_value AS DOUBLE) OR number > TRY_CAST(max_value AS DOUBLE)
                 OR instant < TRY_CAST(min_value AS TIMESTAMP)
                 OR instant > TRY_CAST(max_value AS TIMESTAMP) END) AS unexpected_count
    FROM applicable
    GROUP BY rule_id
)
SELECT rule_id, suite_name,
       CASE WHEN unexpected_count = 0 THEN 'passed' WHEN unexpected_count > 0 THEN 'failed'
            ELSE 'invalid' END AS status,
       evaluated_rows, unexpected_count,
       bool_and(status = 'passed') OVER (PARTITION BY suite_name) AS suite_success
FROM quality_rules LEFT JOIN counted USING (rule_id)
