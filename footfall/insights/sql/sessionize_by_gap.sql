SELECT event_id, user_id, session_id, timestamp, visit_number,
       min(timestamp) OVER (PARTITION BY user_id, visit_number) AS visit_start
FROM ({{insights/visit_events}})
