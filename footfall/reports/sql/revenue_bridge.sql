WITH taken AS (
    SELECT category, revenue, event_type = 'purchase' AS bought, date > DATE '2024-02-25' AS is_now
    FROM ({{sources/stored_events}})
    WHERE date BETWEEN DATE '2024-02-19' AND DATE '2024-03-03'
), weeks AS (
    SELECT category,
           count(*) FILTER (NOT is_now) AS events_before, count(*) FILTER (is_now) AS events_now,
           count(*) FILTER (bought AND NOT is_now) AS purchases_before,
           count(*) FILTER (bought AND is_now) AS purchases_now,
           coalesce(sum(revenue) FILTER (bought AND NOT is_now), 0) AS revenue_before,
           coalesce(sum(revenue) FILTER (bought AND is_now), 0) AS revenue_now,
           purchases_before / nullif(events_before, 0) AS old_conversion,
           revenue_before / nullif(purchases_before, 0) AS old_order_value
    FROM taken
    GROUP BY category
)
SELECT category, revenue_before, revenue_now,
       (events_now - events_before) * old_conversion * old_order_value AS traffic_effect,
       (purchases_now - events_now * old_conversion) * old_order_value AS conversion_effect,
       revenue_now - purchases_now * old_order_value AS order_value_effect
FROM weeks
