WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY campaign) AS size
    FROM (SELECT DISTINCT ad_campaign_id AS campaign, user_id FROM store_events)
    WHERE campaign IS NOT NULL AND user_id IS NOT NULL
)
SELECT a.campaign AS campaign_a, b.campaign AS campaign_b, a.size AS users_a, b.size AS users_b,
       count(*) AS shared_users, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences AS a JOIN audiences AS b ON a.user_id = b.user_id AND a.campaign < b.campaign
GROUP BY a.campaign, b.campaign, a.size, b.size
HAVING count(*) >= 2
