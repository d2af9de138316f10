WITH observed AS (
    SELECT product_id, timestamp, max(price) AS price
    FROM ({{sources/stored_events}})
    WHERE product_id IS NOT NULL AND timestamp IS NOT NULL AND price BETWEEN 0 AND 10000
    GROUP BY product_id, timestamp
), marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY timestamp)
                  AS opens
    FROM observed
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY product_id ORDER BY timestamp) AS version
    FROM marked
)
SELECT product_id, version, min(price) AS price, min(timestamp) AS valid_from,
       lead(min(timestamp)) OVER (PARTITION BY product_id ORDER BY version) AS valid_to,
       count(*) AS observations
FROM numbered
GROUP BY product_id, version
