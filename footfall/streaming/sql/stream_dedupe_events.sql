SELECT event_id, sequence_number, arrived_at, timestamp, user_id, event_type, revenue
FROM ({{streaming/landed_events}})
WHERE json_type(doc, 'event_id') = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, sequence_number) = 1
