WITH marked AS (
    SELECT *, event_type IS DISTINCT FROM lag(event_type) OVER in_order AS is_new
    FROM ({{insights/session_steps}})
    WINDOW in_order AS (PARTITION BY session_id ORDER BY timestamp, event_type)
), journeys AS (
    SELECT string_agg(event_type, '>' ORDER BY timestamp, event_type) FILTER (is_new) AS journey,
           sum(revenue) AS revenue
    FROM marked
    GROUP BY session_id
)
SELECT journey, CAST(row_number() OVER (ORDER BY count(*) DESC, journey) AS INTEGER) AS rank,
       count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share, sum(revenue) AS revenue
FROM journeys
GROUP BY journey
QUALIFY rank <= 50
