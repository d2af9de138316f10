-- The stored events of known types that have a place in a session.
SELECT * FROM ({{sources/stored_events}})
WHERE timestamp IS NOT NULL AND session_id <> ''
  AND event_type IN ('page_view', 'search', 'add_to_cart', 'purchase', 'ad_click')
