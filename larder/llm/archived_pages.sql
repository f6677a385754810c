-- Pages with the same payload of at least 100 bytes revisit the first of them.
WITH payloads AS (
    SELECT page_id, encode(coalesce(html, '')) AS payload,
           CASE WHEN octet_length(payload) >= 100
                THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM pages
)
SELECT page_id, octet_length(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
