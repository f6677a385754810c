-- Demand and receipts per day and pair.
-- uses: clean_sales, clean_shipments
SELECT date, product_id, warehouse_id,
       count(sale) AS sales_lines,
       coalesce(sum(quantity_sold), 0)::bigint AS demand_units,
       count(shipment) AS shipments,
       coalesce(sum(quantity_delivered), 0)::bigint AS received_units
FROM (
    SELECT date, product_id, warehouse_id, line_no AS sale, quantity_sold
    FROM clean_sales JOIN dim_store USING (store_id)
    UNION ALL BY NAME
    SELECT actual_delivery_date AS date, product_id, warehouse_id, line_no AS shipment,
           quantity_delivered
    FROM clean_shipments
)
WHERE date BETWEEN '2024-01-01' AND '2027-12-31'
  AND product_id IS NOT NULL AND warehouse_id IS NOT NULL
GROUP BY date, product_id, warehouse_id
