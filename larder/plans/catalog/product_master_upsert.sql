-- The product master with the catalog merged in.
-- uses: product_master_build
WITH merged AS (
    SELECT * FROM dim_product WHERE product_id NOT IN (SELECT product_id FROM product_master_build)
    UNION ALL BY NAME
    SELECT built.*, subcategory, shelf_life_days, unit_cost, selling_price
    FROM product_master_build built LEFT JOIN dim_product USING (product_id)
)
SELECT *, CASE WHEN product_id NOT IN (SELECT product_id FROM dim_product) THEN 'inserted'
               WHEN product_id IN (SELECT product_id FROM (FROM merged EXCEPT FROM dim_product))
               THEN 'updated' ELSE 'unchanged' END AS action
FROM merged
