-- What each order should have received by the last stock day.
-- uses: clean_purchase_orders, clean_inventory
SELECT line_no, po_id, supplier_id,
       CASE WHEN expected_delivery_date <= today THEN 'Received'
            WHEN order_date <= today THEN 'In Transit' ELSE 'Pending' END AS due_status,
       if(due_status <> 'Received', 0, round_even(
           ordered_quantity * CASE performance_tier WHEN 'Excellent' THEN 985 WHEN 'Good' THEN 965
                                                    WHEN 'Poor' THEN 835 ELSE 920 END / 1000, 0
       ))::bigint AS expected_quantity,
       expected_quantity - coalesce(received_quantity, 0) AS shortfall
FROM clean_purchase_orders LEFT JOIN dim_supplier USING (supplier_id),
     (SELECT max(date) AS today FROM clean_inventory)
WHERE ordered_quantity > 0 AND order_date IS NOT NULL AND expected_delivery_date IS NOT NULL
  AND today IS NOT NULL
