WITH buyers AS (
    SELECT first(category ORDER BY timestamp, category NULLS FIRST) AS category,
           list_sort(list(DISTINCT date)) AS dates
    FROM ({{insights/period_events}})
    WHERE event_type = 'purchase'
    GROUP BY user_id
), waits AS (
    SELECT category, len(dates) > 1 AS came_back,
           CAST(coalesce(dates[2], DATE '2024-03-03') - dates[1] AS INTEGER) AS days
    FROM buyers
), steps AS (
    SELECT category, days,
           (SELECT count(*) FROM waits AS others
            WHERE others.category IS NOT DISTINCT FROM waits.category
              AND others.days >= waits.days) AS waiting,
           count(*) AS repeaters
    FROM waits
    WHERE came_back
    GROUP BY category, days
)
SELECT *, 1 - product(1 - repeaters / waiting) OVER (PARTITION BY category ORDER BY days)
              AS repeat_share
FROM steps
