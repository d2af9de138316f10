SELECT user_id, min(timestamp) AS visit_start, max(timestamp) AS last_event, count(*) AS events,
       count(*) FILTER (event_type = 'purchase') AS purchases, sum(revenue) AS revenue
FROM ({{insights/visit_events}})
GROUP BY user_id, visit_number
