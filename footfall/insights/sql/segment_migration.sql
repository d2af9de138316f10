WITH taken AS (
    SELECT *, date < DATE '2024-02-02' AS is_earlier FROM ({{sources/stored_events}})
    WHERE user_id IS NOT NULL AND date <= DATE '2024-03-03'
), earlier AS (
    SELECT user_id, sum(revenue) AS lifetime_value, {{reports/value_segment}} AS segment
    FROM taken WHERE is_earlier GROUP BY user_id
), later AS (
    SELECT user_id, sum(revenue) AS lifetime_value, {{reports/value_segment}} AS segment,
           sum(revenue) FILTER (NOT is_earlier) AS added
    FROM taken GROUP BY user_id
)
SELECT coalesce(earlier.segment, 'New') AS from_segment, later.segment AS to_segment,
       count(*) AS users, count(*) / sum(count(*)) OVER (PARTITION BY earlier.segment) AS share,
       coalesce(sum(added), 0) AS added_revenue
FROM later LEFT JOIN earlier USING (user_id)
GROUP BY earlier.segment, later.segment
