WITH once_each AS (
    SELECT sequence_number, shard_id, partition_key, date_trunc('hour', arrived_at) AS hour_start,
           (epoch_us(arrived_at) - epoch_us(timestamp)) / 1e6 AS delay, count(*) AS deliveries
    FROM ({{sources/record_events}})
    GROUP BY ALL
)
SELECT shard_id, hour_start, CAST(sum(deliveries) AS BIGINT) AS deliveries, count(*) AS records,
       max(key_records) AS top_key_records, count(*) - count(delay) AS bad_records,
       count(*) FILTER (delay > 3600) AS late_records,
       median(delay) AS median_delay, max(delay) AS max_delay
FROM (SELECT *, count(*) OVER (PARTITION BY shard_id, hour_start, partition_key) AS key_records
      FROM once_each)
GROUP BY shard_id, hour_start
