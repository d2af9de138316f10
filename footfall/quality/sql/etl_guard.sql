SELECT count(*) AS total_records, count(*) - count(user_id) AS null_user_ids,
       null_user_ids > 0 AS warning
FROM store_events
