SELECT date, count(*) AS events,
       count(DISTINCT regexp_replace(object_key, '/?[^/]*$', '')) AS source_folders,
       min(timestamp) AS first_event, max(timestamp) AS last_event, sum(revenue) AS revenue
FROM ({{sources/lake_events}})
WHERE doc IS NOT NULL
GROUP BY date
