WITH views AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS sessions
    FROM (SELECT DISTINCT session_id, product_id FROM store_events
          WHERE event_type = 'page_view' AND product_id IS NOT NULL AND session_id <> '')
)
SELECT a.product_id, b.product_id AS other_product_id,
       CAST(row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)
            AS INTEGER) AS rank,
       count(*) AS shared_sessions, count(*) / a.sessions AS confidence,
       confidence * (SELECT count(DISTINCT session_id) FROM views) / b.sessions AS lift
FROM views AS a JOIN views AS b ON a.session_id = b.session_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.sessions, b.sessions
HAVING count(*) >= 2
QUALIFY rank <= 10
