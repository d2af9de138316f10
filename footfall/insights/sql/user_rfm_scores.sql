WITH buyers AS (
    SELECT user_id, CAST(DATE '2024-03-03' - max(date) AS INTEGER) AS recency_days,
           count(*) AS frequency, round(coalesce(sum(revenue), 0), 2) AS monetary,
           count(*) OVER () AS buyers
    FROM ({{sources/stored_events}})
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND date <= DATE '2024-03-03'
    GROUP BY user_id
)
SELECT user_id, recency_days, frequency, monetary,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // buyers AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // buyers AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // buyers AS INTEGER) AS m_score
FROM buyers
