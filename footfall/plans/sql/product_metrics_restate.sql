WITH corrections AS (
    SELECT * FROM ({{sources/delivered_events}})
    WHERE event_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_id
        ORDER BY received_at DESC, timestamp DESC, event_type DESC, product_id DESC, category DESC,
                 price DESC, revenue DESC)
), fates AS (
    SELECT *, CASE WHEN event_id IN (SELECT event_id FROM corrections) THEN 'withdrawn'
                   ELSE 'kept' END AS fate
    FROM ({{sources/stored_events}})
    UNION ALL BY NAME
    SELECT *, 'added' AS fate FROM corrections
)
SELECT product_id, category, date,
       CASE WHEN bool_and(fate = 'added') THEN 'insert'
            WHEN bool_and(fate = 'withdrawn') THEN 'delete'
            ELSE 'update' END AS action,
       count(*) FILTER (fate <> 'withdrawn') AS total_views,
       count(*) FILTER (fate <> 'withdrawn' AND event_type = 'purchase') AS total_purchases,
       sum(revenue) FILTER (fate <> 'withdrawn') AS total_revenue,
       avg(price) FILTER (fate <> 'withdrawn') AS avg_price,
       total_purchases / nullif(total_views, 0) AS conversion_rate
FROM fates
GROUP BY product_id, category, date
HAVING bool_or(fate <> 'kept')
