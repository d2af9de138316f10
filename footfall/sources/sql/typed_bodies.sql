-- The rows of `bodies` with their JSON object, if they hold one, and its typed event fields.
SELECT *,
       doc ->> 'event_id' AS event_id,
       doc ->> 'user_id' AS user_id,
       doc ->> 'session_id' AS session_id,
       CASE WHEN regexp_full_match(written_time, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')
            THEN TRY_CAST(written_time AS TIMESTAMP)
            WHEN regexp_full_match(written_time,
                                   '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN TRY_CAST(written_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
       END AS timestamp,
       doc ->> 'event_type' AS event_type,
       doc ->> 'product_id' AS product_id,
       doc ->> 'category' AS category,
       CASE WHEN json_type(doc, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(doc ->> 'price' AS DOUBLE) END AS price,
       doc ->> 'device_type' AS device_type,
       doc ->> 'ad_campaign_id' AS ad_campaign_id,
       CASE WHEN json_type(doc, 'revenue') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(doc ->> 'revenue' AS DOUBLE) END AS revenue,
       doc ->> '$.location.country' AS country,
       doc ->> '$.location.city' AS city,
       doc ->> '$.location.ip_address' AS ip_address
FROM (
    SELECT *, doc ->> 'timestamp' AS written_time
    FROM (SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT'
                         THEN TRY_CAST(body AS JSON) END AS doc
          FROM bodies)
)
