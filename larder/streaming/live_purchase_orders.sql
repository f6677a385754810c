-- The last line of each order.
-- uses: typed_fact_purchase_orders
SELECT *,
       count(*) OVER (PARTITION BY po_id) AS versions,
       first_value(order_status) OVER (PARTITION BY po_id ORDER BY line_no) AS first_status
FROM typed_fact_purchase_orders
WHERE po_id IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY po_id)
