-- The stored events of the 7 days before 2024-03-03 and later.
SELECT * FROM ({{sources/stored_events}}) WHERE date >= DATE '2024-02-25'
