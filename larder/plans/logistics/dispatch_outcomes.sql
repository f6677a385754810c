-- Everything about a dispatched order except the store that is drawn for it.
-- uses: clean_purchase_orders, lanes
WITH judged AS (
    SELECT line_no, po_id, shipping_region AS lane, depot.region,
           CASE WHEN po_id || supplier_id || product_id || warehouse_id IS NULL
                  OR order_date IS NULL OR expected_delivery_date IS NULL
                  OR coalesce(ordered_quantity, 0) <= 0 THEN 'invalid'
                WHEN supplier_id NOT IN (SELECT supplier_id FROM dim_supplier)
                THEN 'unknown_supplier'
                WHEN depot.warehouse_id IS NULL THEN 'unknown_warehouse'
                ELSE 'dispatched' END AS outcome
    FROM clean_purchase_orders
    LEFT JOIN lanes USING (supplier_id, warehouse_id)
    LEFT JOIN dim_warehouse depot USING (warehouse_id)
)
SELECT line_no, po_id, outcome,
       printf('SH%09d', row_number() OVER (ORDER BY line_no)) AS shipment_id,
       lane AS shipping_region,
       coalesce(nullif((SELECT count(*) FROM dim_store WHERE region = judged.region), 0),
                (SELECT count(*) FROM dim_store)) AS candidate_stores
FROM judged WHERE outcome = 'dispatched'
UNION ALL BY NAME
SELECT line_no, po_id, outcome FROM judged WHERE outcome <> 'dispatched'
