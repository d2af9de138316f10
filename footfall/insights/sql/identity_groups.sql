WITH RECURSIVE users AS (
    SELECT user_id, sum(revenue) AS revenue FROM store_events WHERE user_id <> '' GROUP BY user_id
), sightings AS (
    SELECT *
    FROM (SELECT DISTINCT user_id, unnest(['session', 'address']) AS kind,
                 unnest([session_id, location.ip_address]) AS value
          FROM store_events)
    WHERE user_id <> '' AND value <> ''
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 5
), links AS (
    SELECT DISTINCT a.user_id AS one, b.user_id AS other
    FROM sightings AS a JOIN sightings AS b USING (kind, value)
), reachable AS (
    SELECT user_id, user_id AS smaller FROM users
    UNION
    SELECT other, smaller FROM reachable JOIN links ON one = user_id WHERE smaller < other
)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       sum(revenue) OVER (PARTITION BY group_id) AS group_revenue
FROM (SELECT user_id, min(smaller) AS group_id FROM reachable GROUP BY user_id)
JOIN users USING (user_id)
