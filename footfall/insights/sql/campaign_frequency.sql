WITH timed AS (
    FROM ({{sources/stored_events}}) WHERE user_id IS NOT NULL AND timestamp IS NOT NULL
), reach AS (
    SELECT ad_campaign_id, user_id, count(DISTINCT date) AS days, min(timestamp) AS since
    FROM timed
    WHERE ad_campaign_id IS NOT NULL AND event_type IS DISTINCT FROM 'purchase'
    GROUP BY ad_campaign_id, user_id
), reached AS (
    SELECT reach.ad_campaign_id, days, count(timed.user_id) AS bought
    FROM reach LEFT JOIN timed
      ON timed.user_id = reach.user_id AND event_type = 'purchase' AND timestamp >= since
    GROUP BY reach.ad_campaign_id, reach.user_id, days
)
SELECT ad_campaign_id, CAST(pow(2, floor(log2(days))) AS INTEGER) AS least_days,
       count(*) AS users, count(*) FILTER (bought > 0) AS buyers,
       CAST(sum(bought) AS BIGINT) AS purchases,
       sum(bought) / sum(days) AS purchases_per_day_reached
FROM reached
GROUP BY ad_campaign_id, least_days
