-- Every element of the readable exports, read with the fixed schema.
WITH bodies AS (SELECT file_name, generate_subscripts(elements, 1) AS position,
                       unnest(elements) AS body
                FROM ({{sources/readable_exports}}))
{{sources/typed_bodies}}
