-- Which catalog files are usable.
-- uses: catalog_fields
SELECT file_name, status, if(status = 'ok', barcode, NULL) AS barcode, product_name
FROM catalog_fields
