-- The facts and revenue of each member of the star schema's dimensions, without surrogate keys.
SELECT dimension, natural_key, count(*) AS fact_rows, sum(revenue) AS revenue
FROM (
    SELECT unnest(['user', 'product', 'category', 'device', 'campaign', 'country', 'date'])
               AS dimension,
           unnest([user_id, product_id, category, device_type, ad_campaign_id, location.country,
                   CAST(date AS VARCHAR)]) AS natural_key,
           revenue
    FROM ({{sources/stored_events}})
)
GROUP BY dimension, natural_key
