WITH steps AS (
    SELECT DISTINCT session_id, timestamp, event_type FROM ({{insights/session_steps}})
), moves AS (
    SELECT event_type AS from_type, lead(event_type, 1, 'end') OVER in_order AS to_type,
           (epoch_us(lead(timestamp) OVER in_order) - epoch_us(timestamp)) / 1e6 AS seconds
    FROM steps
    WINDOW in_order AS (PARTITION BY session_id ORDER BY timestamp, event_type)
    UNION ALL
    SELECT 'start', first(event_type ORDER BY timestamp, event_type), NULL
    FROM steps
    GROUP BY session_id
)
SELECT from_type, to_type, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS probability,
       avg(seconds) AS mean_seconds
FROM moves
GROUP BY from_type, to_type
