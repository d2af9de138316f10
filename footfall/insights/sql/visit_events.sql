-- The stored events that have a user and a time, with the number of their visit.
SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY timestamp) AS visit_number
FROM (
    SELECT *, coalesce(timestamp > lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp)
                                   + INTERVAL 30 MINUTE, true) AS opens
    FROM ({{sources/stored_events}})
    WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
)
