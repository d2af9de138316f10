WITH loaded AS (
    SELECT *, CAST(timestamp AS DATE) AS date FROM ({{sources/export_events}})
    WHERE file_name IN (SELECT file_name FROM ({{quality/quality_check_files}}) WHERE success)
)
{{plans/table_totals_by_date}}
