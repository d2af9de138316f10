SELECT ad_campaign_id, count(DISTINCT user_id) AS unique_users_reached,
       count(*) AS total_ad_interactions, sum(revenue) AS attributed_revenue,
       count(*) FILTER (event_type = 'purchase') AS conversions,
       round(round(attributed_revenue * 100, 4) / total_ad_interactions) / 100
           AS revenue_per_interaction,
       round(10000 * conversions / total_ad_interactions) / 100 AS conversion_rate_pct
FROM ({{sources/stored_events}})
WHERE date >= DATE '2024-02-02' AND ad_campaign_id IS NOT NULL
GROUP BY ad_campaign_id
HAVING total_ad_interactions >= 100
ORDER BY attributed_revenue DESC NULLS LAST, ad_campaign_id
