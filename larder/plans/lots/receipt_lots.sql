-- One numbered lot per delivery.
-- uses: clean_shipments
SELECT printf('LOT%09d', row_number() OVER (ORDER BY line_no)) AS lot_id,
       line_no, shipment_id, po_id, product_id, warehouse_id,
       actual_delivery_date AS receipt_date,
       CASE WHEN shelf_life_days BETWEEN DATE '0001-01-01' - actual_delivery_date
                                     AND DATE '9999-12-31' - actual_delivery_date
            THEN actual_delivery_date + shelf_life_days END AS expiry_date,
       quantity_delivered AS received_units, unit_cost, shelf_life_days
FROM clean_shipments LEFT JOIN dim_product USING (product_id)
WHERE quantity_delivered > 0
