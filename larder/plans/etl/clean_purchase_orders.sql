-- The purchase order fact.
-- uses: typed_fact_purchase_orders
SELECT * FROM typed_fact_purchase_orders
QUALIFY row_number() OVER (PARTITION BY po_id ORDER BY line_no) = 1
