SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS events,
       count(*) FILTER (NOT passes['event_id_not_null']) AS null_event_id,
       count(*) FILTER (NOT passes['user_id_not_null']) AS null_user_id,
       count(*) FILTER (NOT passes['timestamp_not_null']) AS null_timestamp,
       count(*) FILTER (NOT passes['event_type_in_set']) AS bad_event_type,
       count(*) FILTER (NOT passes['device_type_in_set']) AS bad_device_type,
       count(*) FILTER (NOT passes['price_in_range']) AS bad_price,
       count(*) FILTER (NOT passes['revenue_in_range']) AS bad_revenue,
       count(*) FILTER (NOT passes['timestamp_in_range']) AS old_timestamp,
       count(*) FILTER (list_contains(map_values(passes), false)) AS bad_events,
       bad_events = 0 AS success
FROM (SELECT received_at, {{quality/rule_verdicts}} AS passes FROM ({{sources/delivered_events}}))
GROUP BY hour_start
