SELECT field_path,
       CASE WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
            ELSE 'string' END AS field_type,
       count(DISTINCT object_key) AS objects,
       min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM ({{sources/lake_members}})
WHERE field_path IS NOT NULL
GROUP BY field_path
