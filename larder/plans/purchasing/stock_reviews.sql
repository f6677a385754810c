-- The stock records that fall on a review day, with their pair's overall and recent demand.
-- uses: clean_inventory, supplier_choice
WITH records AS (
    SELECT line_no, date AS order_date, product_id, warehouse_id,
           coalesce(closing_stock, 0)::hugeint AS stock,
           coalesce(sum(demand_units) OVER pair, 0) AS demand,
           count(*) OVER pair AS days,
           coalesce(sum(demand_units) OVER recent, 0) AS recent_demand,
           count(*) OVER recent AS recent_days,
           date - min(date) OVER () AS day_number
    FROM clean_inventory
    WHERE date IS NOT NULL AND product_id IS NOT NULL AND warehouse_id IS NOT NULL
    WINDOW pair AS (PARTITION BY product_id, warehouse_id),
           recent AS (PARTITION BY product_id, warehouse_id ORDER BY date
                      RANGE INTERVAL 29 DAY PRECEDING)
)
SELECT records.*, unit_cost, supplier_id, lead_time_days
FROM records JOIN dim_product USING (product_id) JOIN supplier_choice USING (warehouse_id)
WHERE day_number % 7 = 0 AND unit_cost > 0
