-- The product table of the events in `facts`.
SELECT product_id, category, date,
       count(*) AS total_views,
       count(*) FILTER (event_type = 'purchase') AS total_purchases,
       sum(revenue) AS total_revenue,
       avg(price) AS avg_price,
       total_purchases / total_views AS conversion_rate
FROM facts
GROUP BY product_id, category, date
