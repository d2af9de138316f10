SELECT ad_campaign_id, sum(share) AS credited_purchases,
       sum(share * coalesce(revenue, 0)) AS credited_revenue
FROM (SELECT *, 1 / count(*) OVER (PARTITION BY purchase) AS share
      FROM ({{insights/purchase_clicks}}))
GROUP BY ad_campaign_id
