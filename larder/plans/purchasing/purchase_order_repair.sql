-- The earliest valid line of each order, with its received quantity repaired.
-- uses: typed_fact_purchase_orders
SELECT * REPLACE (
    CASE WHEN order_status IN ('Pending', 'In Transit') THEN 0
         WHEN received_quantity > 0 THEN least(received_quantity, ordered_quantity)
         WHEN order_status = 'Received' THEN round_even(ordered_quantity * 9 / 10, 0)::bigint
         ELSE 0 END AS received_quantity
)
FROM typed_fact_purchase_orders
WHERE ordered_quantity > 0 AND unit_cost > 0 AND reorder_point >= 0 AND safety_stock >= 0
QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY line_no) = 1
