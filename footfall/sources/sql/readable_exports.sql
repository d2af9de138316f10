-- The exported files that hold one JSON array of objects.
SELECT file_name, json_extract(doc, '$[*]') AS elements
FROM (SELECT file_name, TRY_CAST(body AS JSON) AS doc FROM batch_files)
WHERE json_type(doc) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(doc, '$[*]'))
