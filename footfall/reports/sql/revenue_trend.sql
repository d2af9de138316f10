WITH taken AS (
    SELECT * FROM ({{sources/stored_events}})
    WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-03-03'
), grid AS (
    SELECT category, DATE '2024-01-01' + CAST(unnest(range(63)) AS INTEGER) AS date
    FROM (SELECT DISTINCT category FROM taken)
), days AS (
    SELECT category, date, coalesce(sum(revenue), 0) AS revenue
    FROM (FROM grid UNION ALL BY NAME FROM taken)
    GROUP BY category, date
)
SELECT *,
       CASE WHEN date >= DATE '2024-01-07'
            THEN avg(revenue) OVER (PARTITION BY category ORDER BY date ROWS 6 PRECEDING)
       END AS mean_7d,
       sum(revenue) OVER (PARTITION BY category, month(date) ORDER BY date) AS month_to_date,
       lag(revenue, 7) OVER (PARTITION BY category ORDER BY date) AS week_ago
FROM days
