WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(clicked_at)
                             RANGE 59999999 PRECEDING) AS size
    FROM ({{insights/distinct_clicks}})
)
SELECT user_id, count(*) AS clicks, count(*) FILTER (size >= 10) AS burst_clicks,
       max(size) AS peak_size, first(clicked_at ORDER BY size DESC, clicked_at) AS peak_at
FROM sized
GROUP BY user_id
HAVING peak_size >= 10
