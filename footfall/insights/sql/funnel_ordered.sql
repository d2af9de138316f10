WITH times AS (
    SELECT min(timestamp) FILTER (event_type = 'page_view') AS viewed,
           list(timestamp) FILTER (event_type = 'search') AS searches,
           list(timestamp) FILTER (event_type = 'add_to_cart') AS additions,
           list(timestamp) FILTER (event_type = 'purchase') AS purchases
    FROM ({{sources/stored_events}})
    WHERE session_id IS NOT NULL
    GROUP BY session_id, user_id
), step_2 AS (SELECT *, list_min([t FOR t IN searches IF t > viewed]) AS searched FROM times
), step_3 AS (SELECT *, list_min([t FOR t IN additions IF t > searched]) AS carted FROM step_2
), step_4 AS (SELECT *, list_min([t FOR t IN purchases IF t > carted]) AS bought FROM step_3
), steps AS (
    SELECT unnest([1, 2, 3, 4]) AS step,
           unnest(['page_view', 'search', 'add_to_cart', 'purchase']) AS event_type,
           unnest([viewed, searched, carted, bought]) AS reached,
           unnest([NULL, viewed, searched, carted]) AS earlier
    FROM step_4
)
SELECT step, event_type, count(reached) AS sessions,
       count(reached) / nullif(count(earlier), 0) AS share_of_previous,
       median((epoch_us(reached) - epoch_us(earlier)) / 1e6) AS median_seconds
FROM steps
GROUP BY step, event_type
