-- The incoming events with their times, date and delivery date in UTC.
SELECT * REPLACE (timestamp AT TIME ZONE 'UTC' AS timestamp,
                  received_at AT TIME ZONE 'UTC' AS received_at),
       CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS date,
       CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS delivery_date
FROM incoming_events
