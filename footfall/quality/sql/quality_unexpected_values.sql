WITH cells AS (
    SELECT unnest(['event_type', 'device_type']) AS column_name,
           unnest([event_type, device_type]) AS value,
           unnest([['page_view', 'search', 'add_to_cart', 'purchase', 'ad_click'],
                   ['mobile', 'desktop', 'tablet']]) AS allowed,
           timestamp
    FROM ({{sources/stored_events}})
)
SELECT column_name, value, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen,
       list_intersect(allowed, [translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                          'abcdefghijklmnopqrstuvwxyz')])[1] AS repairs_to
FROM cells
WHERE NOT list_contains(allowed, value)
GROUP BY column_name, value, allowed
