-- The stored events of known users from 2024-01-01 through 2024-03-03.
SELECT * FROM ({{sources/stored_events}})
WHERE user_id IS NOT NULL AND date BETWEEN DATE '2024-01-01' AND DATE '2024-03-03'
