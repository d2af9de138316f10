SELECT DISTINCT sequence_number, shard_id, arrived_at,
       CASE WHEN body IS NULL THEN 'bad_encoding' WHEN doc IS NULL THEN 'bad_json'
            WHEN written_time IS NULL THEN 'missing_timestamp' ELSE 'bad_timestamp' END AS reason,
       data
FROM ({{sources/record_events}})
WHERE timestamp IS NULL
