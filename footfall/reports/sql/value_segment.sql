-- The segment that a `lifetime_value` earns.
CASE WHEN round(lifetime_value * 100) >= 100000 THEN 'High Value'
     WHEN round(lifetime_value * 100) >= 50000 THEN 'Medium Value'
     WHEN round(lifetime_value * 100) > 0 THEN 'Low Value'
     ELSE 'Browser' END
