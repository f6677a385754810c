-- The first occurrence of each barcode that has no file yet.
-- uses: page_products
WITH listed AS (
    SELECT page_no, unnest(products) AS product, generate_subscripts(products, 1)::int AS position
    FROM page_products
)
SELECT regexp_replace(product ->> '$.code', '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
           AS barcode,
       page_no, position, product ->> '$.product_name' AS product_name
FROM listed
WHERE barcode <> '' AND barcode || '.json' NOT IN (SELECT file_name FROM product_files)
QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY page_no, position) = 1
