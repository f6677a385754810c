-- Booked against delivered units of each order id.
-- uses: clean_purchase_orders, clean_shipments
SELECT po_id, orders.ordered_quantity, received_quantity,
       count(loads.line_no) AS shipments,
       coalesce(sum(quantity_delivered), 0)::bigint AS delivered_units,
       max(actual_delivery_date) AS last_delivery_date,
       CASE WHEN count(orders.line_no) = 0 THEN 'no_order'
            WHEN shipments = 0 THEN 'no_shipment'
            WHEN coalesce(received_quantity, 0) = delivered_units THEN 'matched'
            WHEN coalesce(received_quantity, 0) > delivered_units THEN 'booked_more'
            ELSE 'booked_less' END AS match_status
FROM clean_purchase_orders orders FULL JOIN clean_shipments loads USING (po_id)
WHERE po_id IS NOT NULL
GROUP BY 1, 2, 3
