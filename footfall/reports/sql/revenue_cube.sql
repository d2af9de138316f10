SELECT CAST(grouping(week, category, device_type) AS INTEGER) AS level, week, category, device_type,
       count(*) AS events, count(DISTINCT user_id) AS users,
       count(*) FILTER (event_type = 'purchase') AS purchases, sum(revenue) AS revenue
FROM (SELECT *, CAST(date_trunc('week', date) AS DATE) AS week FROM ({{sources/stored_events}}))
GROUP BY CUBE (week, category, device_type)
HAVING count(*) > 0
