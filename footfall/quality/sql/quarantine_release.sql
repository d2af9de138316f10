WITH tidied AS (
    SELECT * EXCLUDE (broken_rules) REPLACE (
        translate(trim(event_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                  'abcdefghijklmnopqrstuvwxyz') AS event_type,
        translate(trim(device_type, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                  'abcdefghijklmnopqrstuvwxyz') AS device_type)
    FROM ({{quality/quality_quarantine}})
)
SELECT * FROM tidied WHERE list_bool_and(map_values({{quality/rule_verdicts}}))
