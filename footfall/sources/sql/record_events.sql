-- Every delivery of a stream record, decoded and read with the fixed schema.
WITH bodies AS (SELECT * REPLACE (arrived_at AT TIME ZONE 'UTC' AS arrived_at),
                       TRY(decode(from_base64(data))) AS body
                FROM stream_records)
SELECT *, CAST(timestamp AS DATE) AS date FROM ({{sources/typed_bodies}})
