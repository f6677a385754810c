-- Count every window of 400 bytes, and remove each byte that a window seen twice covers.
WITH contents AS (
    SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents
), bytes AS (
    SELECT doc_id, place, hex(content[place:place]) AS byte,
           CASE WHEN place + 399 <= octet_length(content)
                THEN hash(content[place:place + 399]) END AS window_hash
    FROM (SELECT *, unnest(generate_series(1, octet_length(content))) AS place FROM contents)
), judged AS (
    SELECT doc_id, place, byte,
           coalesce(max(CASE WHEN seen > 1 THEN place END) OVER so_far > place - 400, false) AS gone
    FROM bytes
    LEFT JOIN (SELECT window_hash, count(*) AS seen FROM bytes GROUP BY 1) USING (window_hash)
    WINDOW so_far AS (PARTITION BY doc_id ORDER BY place)
), runs AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM judged
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed,
       count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), '')))
           AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
