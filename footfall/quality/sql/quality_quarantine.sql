SELECT * EXCLUDE (location, date),
       array_to_string([verdict.key FOR verdict IN map_entries({{quality/rule_verdicts}})
                        IF NOT verdict.value], ',') AS broken_rules
FROM ({{sources/stored_events}})
WHERE broken_rules <> ''
