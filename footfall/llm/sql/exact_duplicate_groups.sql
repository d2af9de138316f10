SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = keep_id AS kept, sha256(folded) AS text_sha256
FROM ({{llm/folded_texts}})
WINDOW equal AS (PARTITION BY folded)
