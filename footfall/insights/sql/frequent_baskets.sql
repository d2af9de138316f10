WITH RECURSIVE products AS (
    SELECT product_id, list(DISTINCT session_id) AS sessions
    FROM store_events
    WHERE event_type IN ('add_to_cart', 'purchase') AND product_id IS NOT NULL AND session_id <> ''
    GROUP BY product_id
), common AS (
    SELECT *, (SELECT len(list_distinct(flatten(list(sessions)))) FROM products) AS all_baskets
    FROM products
    WHERE len(sessions) >= greatest(2, all_baskets / 2000)
), sets AS (
    SELECT [product_id] AS items, sessions, all_baskets FROM common
    UNION ALL
    SELECT list_append(items, product_id), list_intersect(sets.sessions, common.sessions) AS shared,
           common.all_baskets
    FROM sets JOIN common ON product_id > items[-1]
    WHERE len(shared) >= greatest(2, common.all_baskets / 2000)
)
SELECT array_to_string(items, '|') AS products, CAST(len(items) AS INTEGER) AS set_size,
       len(sessions) AS baskets, len(sessions) / all_baskets AS support
FROM sets
WHERE len(items) >= 2
