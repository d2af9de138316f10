SELECT column_name, count(*) AS total_rows,
       count(*) - count(text) - count(number) - count(instant) AS null_rows,
       count(DISTINCT text) + count(DISTINCT number) + count(DISTINCT instant) AS distinct_values,
       CAST(min(length(text)) AS INTEGER) AS min_length,
       CAST(max(length(text)) AS INTEGER) AS max_length,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM ({{quality/event_cells}})
GROUP BY column_name
