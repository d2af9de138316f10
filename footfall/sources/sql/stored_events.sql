-- The stored events with their timestamp and date in UTC.
SELECT * REPLACE (timestamp AT TIME ZONE 'UTC' AS timestamp),
       CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS date
FROM store_events
