-- The stored and the baseline events, told apart by `is_current`.
SELECT *, true AS is_current FROM store_events
UNION ALL BY NAME
SELECT *, false AS is_current FROM baseline_events
