-- One product per barcode, from its lowest file name.
-- uses: catalog_fields, catalog_categories, catalog_pack_sizes
SELECT 'P' || barcode AS product_id, barcode, product_name, coalesce(brands, 'Unknown') AS brand,
       category, unit_size, unit_of_measure, coalesce(countries, 'Unknown') AS countries,
       coalesce(packaging, 'Unknown') AS packaging
FROM catalog_fields
JOIN catalog_categories USING (file_name)
JOIN catalog_pack_sizes USING (file_name)
QUALIFY file_name = min(file_name) OVER (PARTITION BY barcode)
