-- The drift metrics of each `day` in `sides`, whose events are current or baseline ones.
WITH means AS (
    SELECT day, name, avg(amount) FILTER (is_current) AS now,
           avg(amount) FILTER (NOT is_current) AS baseline
    FROM (SELECT day, is_current, unnest(['price', 'revenue']) AS name,
                 unnest([if(isnan(price), NULL, price),
                         if(isnan(revenue), NULL, revenue)]) AS amount
          FROM sides)
    GROUP BY day, name
    HAVING count(DISTINCT is_current) = 2
), shares AS (
    SELECT day, is_current, name, label,
           count(*) / sum(count(*)) OVER (PARTITION BY day, is_current, name) AS share
    FROM (SELECT day, is_current, unnest(['event_type', 'device_type', 'category']) AS name,
                 unnest([event_type, device_type, category]) AS label
          FROM sides)
    WHERE label IS NOT NULL
    GROUP BY day, is_current, name, label
)
SELECT day, name || '_drift_pct' AS metric, abs(now - baseline) / nullif(baseline, 0) * 100 AS value
FROM means
UNION ALL
SELECT day, name || '_kl_divergence', sum(p.share * ln(p.share / q.share))
FROM shares AS p JOIN shares AS q USING (day, name, label)
WHERE p.is_current AND NOT q.is_current
GROUP BY day, name
