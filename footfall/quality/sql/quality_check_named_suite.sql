WITH kinds AS (
    SELECT unnest(['event_id', 'user_id', 'session_id', 'event_type', 'product_id', 'category',
                   'device_type', 'ad_campaign_id', 'location.country', 'location.city',
                   'location.ip_address']) AS column_name, 'text' AS kind
    UNION ALL VALUES ('price', 'number'), ('revenue', 'number'), ('timestamp', 'instant'),
                     ('location', 'struct')
), rules AS (
    SELECT *, coalesce(
        rule_kind = 'not_null' AND kind IS NOT NULL
        OR rule_kind = 'in_set' AND kind = 'text' AND value_set IS NOT NULL
        OR rule_kind = 'between' AND list_bool_and([
            CASE kind WHEN 'number' THEN TRY_CAST(bound AS DOUBLE) IS NOT NULL
                      WHEN 'instant' THEN TRY_CAST(bound AS TIMESTAMP) IS NOT NULL
                      ELSE false END
            FOR bound IN [min_value, max_value] IF bound IS NOT NULL]), false) AS is_valid
    FROM quality_rules LEFT JOIN kinds USING (column_name)
), cells AS (
    SELECT *, doc ->> ('$.' || column_name) AS text,
           CASE column_name WHEN 'price' THEN price ELSE revenue END AS number
    FROM ({{sources/export_events}}), (FROM rules WHERE is_valid)
), failed AS (
    SELECT DISTINCT file_name, rule_id, true AS has_failed
    FROM cells
    WHERE CASE
        WHEN rule_kind = 'not_null' THEN text IS NULL
        WHEN text IS NULL THEN false
        WHEN rule_kind = 'in_set' THEN NOT list_contains(value_set, text)
        WHEN kind = 'number' THEN number IS NULL OR number < TRY_CAST(min_value AS DOUBLE)
                                                 OR number > TRY_CAST(max_value AS DOUBLE)
        ELSE timestamp IS NULL OR timestamp < TRY_CAST(min_value AS TIMESTAMP)
                               OR timestamp > TRY_CAST(max_value AS TIMESTAMP) END
)
SELECT file_name, suite_name, len(elements) AS events,
       CASE WHEN events >= 0 THEN count(*) FILTER (NOT is_valid)::INTEGER END AS invalid_rules,
       CASE WHEN events >= 0 THEN count(has_failed)::INTEGER END AS failed_rules,
       count(*)::INTEGER - invalid_rules - failed_rules AS passed_rules,
       coalesce(passed_rules = count(*), false) AS success
FROM batch_files LEFT JOIN ({{sources/readable_exports}}) USING (file_name)
     CROSS JOIN rules LEFT JOIN failed USING (file_name, rule_id)
GROUP BY file_name, suite_name, events
