-- The status of every catalog file and the tidied fields of its product.
WITH documents AS (
    SELECT file_name, CASE WHEN json_valid(body) THEN body::json END AS document FROM product_files
), given AS (
    SELECT file_name, json_type(document) = 'OBJECT' AS readable,
           regexp_replace(document ->> '$.product.code',
                          '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS code,
           document ->> '$.product.product_name' AS product_name,
           document ->> '$.product.brands' AS brands,
           lower(document ->> '$.product.categories') AS categories,
           document ->> '$.product.countries' AS countries,
           lower(document ->> '$.product.quantity') AS quantity,
           document ->> '$.product.packaging' AS packaging
    FROM documents
), tidied AS (
    SELECT file_name, readable,
           coalesce(nullif(code, ''), regexp_replace(file_name, '\.json$', '')) AS barcode,
           nullif(trim(regexp_replace(COLUMNS(* EXCLUDE (file_name, readable, code)),
                                      '[\pZ\t-\r\x85]+', ' ', 'g')), '')
    FROM given
)
SELECT *, CASE WHEN readable IS NOT TRUE THEN 'unreadable'
               WHEN product_name IS NULL THEN 'unnamed' ELSE 'ok' END AS status
FROM tidied
