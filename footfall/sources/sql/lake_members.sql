-- Every non-null member of the lake's objects, at any depth; the objects have a null path.
WITH RECURSIVE members AS (
    SELECT object_key, modified_at, CAST(NULL AS VARCHAR) AS field_path, doc AS value
    FROM ({{sources/lake_events}})
    WHERE doc IS NOT NULL
    UNION ALL
    SELECT object_key, modified_at, concat_ws('.', field_path, member.key), member.value
    FROM members AS parent, json_each(parent.value) AS member
    WHERE json_type(parent.value) = 'OBJECT' AND member.type <> 'NULL'
)
SELECT object_key, modified_at, field_path,
       CASE json_type(value) WHEN 'BIGINT' THEN 'bigint' WHEN 'UBIGINT' THEN 'bigint'
                             WHEN 'DOUBLE' THEN 'double' WHEN 'BOOLEAN' THEN 'boolean'
                             WHEN 'OBJECT' THEN 'struct' WHEN 'ARRAY' THEN 'array'
                             ELSE 'string' END AS kind
FROM members
