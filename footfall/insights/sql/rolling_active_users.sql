WITH activity AS (
    SELECT DISTINCT user_id, date AS active_on, min(date) OVER (PARTITION BY user_id) AS first_date
    FROM ({{insights/period_events}})
)
SELECT date, count(DISTINCT user_id) FILTER (active_on = date) AS users_1d,
       count(DISTINCT user_id) FILTER (active_on > date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_30d,
       count(DISTINCT user_id) FILTER (first_date = date) AS new_users,
       users_1d / nullif(users_30d, 0) AS stickiness
FROM (SELECT DATE '2024-01-01' + CAST(range AS INTEGER) AS date FROM range(63))
LEFT JOIN activity ON active_on BETWEEN date - 29 AND date
GROUP BY date
