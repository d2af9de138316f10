WITH elements AS (
    -- A value that is given but unreadable stands as one below its range.
    SELECT * REPLACE (
        coalesce(price, CASE WHEN json_type(doc, 'price') <> 'NULL' THEN -1 END) AS price,
        coalesce(revenue, CASE WHEN json_type(doc, 'revenue') <> 'NULL' THEN -1 END) AS revenue,
        coalesce(timestamp, CASE WHEN written_time IS NOT NULL THEN TIMESTAMP '1970-01-01' END)
            AS timestamp)
    FROM ({{sources/export_events}})
), failures AS (
    SELECT file_name, list_sort(list(DISTINCT key)) AS names
    FROM (SELECT file_name, unnest(map_entries({{quality/rule_verdicts}}), recursive := true)
          FROM elements)
    WHERE NOT value
    GROUP BY file_name
), checked AS (
    SELECT file_name, len(elements) AS events, 8 AS evaluated_rules,
           CAST(coalesce(len(names), 0) AS INTEGER) AS failed_rules,
           coalesce(array_to_string(names, ','), '') AS failed_names
    FROM ({{sources/readable_exports}}) LEFT JOIN failures USING (file_name)
)
SELECT file_name, events, evaluated_rules, failed_rules, failed_names,
       coalesce(failed_rules = 0, false) AS success
FROM batch_files LEFT JOIN checked USING (file_name)
