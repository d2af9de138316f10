WITH placed AS (
    SELECT *,
           CAST(date_trunc('week', min(date) OVER (PARTITION BY user_id)) AS DATE) AS cohort_week,
           (date - cohort_week) // 7 AS week_number
    FROM ({{insights/period_events}})
), grid AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_users,
           unnest(generate_series(0, (DATE '2024-03-03' - cohort_week) // 7)) AS week_number
    FROM placed
    GROUP BY cohort_week
)
SELECT cohort_week, CAST(week_number AS INTEGER) AS week_number, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention,
       coalesce(sum(revenue), 0) AS revenue
FROM grid LEFT JOIN placed USING (cohort_week, week_number)
GROUP BY cohort_week, week_number, cohort_users
