WITH lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, number) AS place,
           list_distinct(regexp_extract_all(lower(line), '[^\x20\x09-\x0D]+')) AS words
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
                 generate_subscripts(string_split(text, chr(10)), 1) AS number
          FROM documents)
), members AS (
    SELECT place, len(words) AS size, unnest(words) AS word FROM lines
), removed AS (
    SELECT DISTINCT a.place, true AS is_removed
    FROM members a JOIN members b
      ON a.word = b.word AND b.place < a.place
     AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
    GROUP BY a.place, b.place, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
)
SELECT doc_id,
       CASE WHEN count(line) > 0 THEN
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), '')
       END AS text,
       count(line) AS n_lines, count(is_removed) AS n_removed
FROM (SELECT doc_id FROM documents) LEFT JOIN lines USING (doc_id) LEFT JOIN removed USING (place)
GROUP BY doc_id
