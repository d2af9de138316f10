WITH verdicts AS (
    SELECT date, unnest(map_entries({{quality/rule_verdicts}}), recursive := true)
    FROM ({{sources/stored_events}})
), days AS (
    SELECT date, key AS rule, count(value) AS evaluated_rows,
           count(*) FILTER (NOT value) AS unexpected_count
    FROM verdicts
    GROUP BY date, key
)
SELECT *, 100 * unexpected_count / nullif(evaluated_rows, 0) AS unexpected_pct,
       (SELECT 100 * sum(unexpected_count) / nullif(sum(evaluated_rows), 0)
        FROM days AS earlier
        WHERE earlier.rule = days.rule AND earlier.date BETWEEN days.date - 7 AND days.date - 1)
           AS prior_week_pct
FROM days
