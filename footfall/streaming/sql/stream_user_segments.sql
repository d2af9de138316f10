WITH totals AS (
    SELECT user_id, sum(revenue) AS lifetime_value,
           count(*) FILTER (event_type = 'purchase') AS total_purchases,
           max(date) AS last_activity_date, {{reports/value_segment}} AS customer_segment
    FROM (FROM ({{sources/stored_events}}) UNION ALL BY NAME FROM ({{sources/delivered_events}}))
    WHERE user_id IS NOT NULL
    GROUP BY user_id
)
SELECT totals.*, stored.customer_segment AS initial_segment
FROM totals LEFT JOIN ({{reports/user_profiles}}) AS stored USING (user_id)
