SELECT *, {{reports/value_segment}} AS customer_segment
FROM (
    SELECT user_id, count(DISTINCT session_id) AS total_sessions, sum(revenue) AS lifetime_value,
           count(*) FILTER (event_type = 'purchase') AS total_purchases,
           max(date) AS last_activity_date
    FROM ({{sources/stored_events}})
    GROUP BY user_id
)
