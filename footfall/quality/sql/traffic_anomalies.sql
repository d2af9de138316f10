WITH hours AS (
    SELECT hour_start, count(timestamp) AS events
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-04', INTERVAL 1 HOUR) AS t(hour_start)
    LEFT JOIN ({{sources/stored_events}}) ON date_trunc('hour', timestamp) = hour_start
    GROUP BY hour_start
), compared AS (
    SELECT *, quantile_disc(events, 0.5) OVER (PARTITION BY hour(hour_start) ORDER BY hour_start
                                               ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS expected
    FROM hours
)
SELECT *, CASE WHEN abs(events - expected) < 10 THEN 'normal'
               WHEN events >= 3 * expected THEN 'spike'
               WHEN expected >= 3 * events THEN 'drop'
               ELSE 'normal' END AS status
FROM compared
WHERE hour_start >= TIMESTAMP '2024-01-08'
