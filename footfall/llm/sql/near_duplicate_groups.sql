WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[n:n + 4], ' ')
        FOR n IN generate_series(1, greatest(len(words) - 4, sign(len(words))))]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all(folded, '[^\x20\x09-\x0D]+') AS words
          FROM ({{llm/folded_texts}}))
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS one FROM sets
    UNION
    SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(one) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
