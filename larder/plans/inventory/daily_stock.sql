-- The last count of each known pair on each day.
-- uses: clean_inventory
SELECT clean_inventory.*, unit_cost, selling_price, capacity_units
FROM clean_inventory JOIN dim_product USING (product_id) JOIN dim_warehouse USING (warehouse_id)
WHERE date IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY product_id, warehouse_id, date)
