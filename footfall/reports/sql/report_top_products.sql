SELECT category, product_id, sum(revenue) AS total_revenue,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       count(*) AS total_interactions,
       round(10000 * purchases / total_interactions) / 100 AS conversion_rate
FROM ({{reports/week_events}})
GROUP BY category, product_id
QUALIFY 5 >= row_number() OVER (PARTITION BY category
                                ORDER BY round(total_revenue * 100) DESC, product_id)
ORDER BY category, round(total_revenue * 100) DESC, product_id
