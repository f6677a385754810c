-- Every typed value of the five feeds as a row of its own, and whether its line survives cleaning.
-- uses: typed_fact_sales, typed_fact_inventory, typed_fact_purchase_orders
-- uses: typed_fact_shipments, typed_fact_inventory_aging
WITH lines AS (
    SELECT 'fact_sales' AS table_name, sale_id AS key, COLUMNS(*)::varchar FROM typed_fact_sales
    UNION ALL BY NAME
    SELECT 'fact_inventory' AS table_name, inventory_id AS key, COLUMNS(*)::varchar
    FROM typed_fact_inventory
    UNION ALL BY NAME
    SELECT 'fact_purchase_orders' AS table_name, po_id AS key, COLUMNS(*)::varchar
    FROM typed_fact_purchase_orders
    UNION ALL BY NAME
    SELECT 'fact_shipments' AS table_name, shipment_id AS key, COLUMNS(*)::varchar
    FROM typed_fact_shipments
    UNION ALL BY NAME
    SELECT 'fact_inventory_aging' AS table_name, lot_id AS key, COLUMNS(*)::varchar
    FROM typed_fact_inventory_aging
), marked AS (
    SELECT * EXCLUDE (key),
           row_number() OVER (PARTITION BY table_name, key ORDER BY line_no::bigint) = 1 AS is_first
    FROM lines
)
SELECT * FROM marked
UNPIVOT INCLUDE NULLS (cell FOR "column" IN (COLUMNS(* EXCLUDE (table_name, line_no, is_first))))
