FROM ({{reports/user_profiles}})
SELECT customer_segment, count(*) AS user_count, avg(lifetime_value) AS avg_lifetime_value,
       avg(total_purchases) AS avg_purchases, avg(total_sessions) AS avg_sessions
GROUP BY ALL
ORDER BY avg_lifetime_value DESC NULLS LAST
