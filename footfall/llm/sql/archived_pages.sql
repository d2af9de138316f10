WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
           CAST(CAST(unhex(sha1(payload)) AS BIT) AS VARCHAR) AS bits,
           row_number() OVER equal = 1 AS is_first, first(page_id) OVER equal AS first_id
    FROM pages
    WINDOW equal AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST)
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[CAST('0b' || substr(bits, n, 5) AS INTEGER) + 1]
           FOR n IN range(1, 160, 5)], '') AS payload_digest,
       CASE WHEN is_first THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN NOT is_first THEN first_id END AS refers_to,
       CAST(NULL AS VARCHAR) AS error
FROM payloads
