-- What an archive of the pages must say of each: of equal payloads from 1000 bytes on, only the last page's is stored.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
    FROM pages
), stored AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 THEN max(page_id) OVER (PARTITION BY payload_digest) END AS original
    FROM payloads
)
SELECT
    page_id,
    payload_bytes,
    payload_digest,
    CASE WHEN original <> page_id THEN 'revisit' ELSE 'response' END AS record_type,
    nullif(original, page_id) AS refers_to
FROM stored
