-- The latest count of each pair.
-- uses: typed_fact_inventory
SELECT product_id, warehouse_id, line_no, date, closing_stock, demand_units,
       max(date) FILTER (stockout_units > 0) OVER (PARTITION BY product_id, warehouse_id)
           AS last_stockout_date,
       CASE WHEN closing_stock <= 0 THEN 'out'
            WHEN closing_stock < 7 * demand_units::hugeint THEN 'low' ELSE 'ok' END AS alert
FROM typed_fact_inventory
WHERE date IS NOT NULL AND product_id IS NOT NULL AND warehouse_id IS NOT NULL
  AND closing_stock IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id
                           ORDER BY date DESC, line_no DESC) = 1
