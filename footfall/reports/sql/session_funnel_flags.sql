SELECT session_id, user_id,
       CAST(list_contains(types, 'page_view') AS INTEGER) AS has_page_view,
       CAST(list_contains(types, 'search') AS INTEGER) AS has_search,
       CAST(list_contains(types, 'add_to_cart') AS INTEGER) AS has_add_to_cart,
       CAST(list_contains(types, 'purchase') AS INTEGER) AS has_purchase,
       session_revenue
FROM (SELECT session_id, user_id, list(event_type) AS types, sum(revenue) AS session_revenue
      FROM ({{reports/week_events}})
      GROUP BY ALL)
