-- Delivered shipments with their order.
-- uses: clean_purchase_orders, clean_shipments
SELECT shipment_id, po_id, orders.supplier_id, order_date, actual_delivery_date, quantity_delivered,
       (actual_delivery_date - order_date)::int AS lead_days,
       if(actual_delivery_date < orders.expected_delivery_date, 0,
          actual_delivery_date - orders.expected_delivery_date)::int AS delay_days
FROM clean_shipments JOIN clean_purchase_orders orders USING (po_id)
WHERE shipment_id IS NOT NULL AND actual_delivery_date IS NOT NULL
