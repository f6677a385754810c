-- The first thing wrong with each product.
SELECT product_id, barcode,
       CASE WHEN row_number() OVER (PARTITION BY barcode ORDER BY product_id) > 1
            THEN 'duplicate_barcode'
            WHEN product_name IS NULL THEN 'no_name'
            WHEN coalesce(unit_cost, 0) <= 0 OR coalesce(selling_price, 0) <= 0
            THEN 'bad_cost_or_price'
            WHEN selling_price <= unit_cost THEN 'no_margin'
            ELSE 'valid' END AS verdict
FROM dim_product
