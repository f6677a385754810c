-- The first 500 new products before the first page that fails.
-- uses: catalog_ingest
SELECT barcode, row_number() OVER (ORDER BY page_no, position)::int AS saved_no, page_no, position
FROM catalog_ingest saved
WHERE NOT EXISTS (
    SELECT * FROM page_products page
    WHERE page.page_no <= saved.page_no AND coalesce(len(products), 0) = 0
)
QUALIFY saved_no <= 500
