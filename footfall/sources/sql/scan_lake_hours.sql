WITH placed AS (
    SELECT *, try_strptime(regexp_extract(object_key, '^(.*?/){4}'),
                           'year=%Y/month=%m/day=%d/hour=%H/') AS folder
    FROM ({{sources/lake_events}})
)
SELECT CAST(year(folder) AS INTEGER) AS year, CAST(month(folder) AS INTEGER) AS month,
       CAST(day(folder) AS INTEGER) AS day, CAST(hour(folder) AS INTEGER) AS hour,
       count(*) AS objects, count(doc) AS events,
       count(*) FILTER (date_trunc('hour', timestamp) <> folder) AS misplaced,
       sum(revenue) AS revenue
FROM placed
WHERE folder BETWEEN TIMESTAMP '2024-02-28 18:00:00' AND TIMESTAMP '2024-03-01 05:00:00'
GROUP BY folder
