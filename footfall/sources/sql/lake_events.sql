-- Every object of the raw lake, read with the fixed schema.
WITH bodies AS (SELECT object_key, modified_at AT TIME ZONE 'UTC' AS modified_at, body
                FROM lake_objects)
SELECT *, CAST(timestamp AS DATE) AS date FROM ({{sources/typed_bodies}})
