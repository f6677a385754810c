-- Violations of every declared key by the incoming data.
-- uses: typed_cells, date_dimension
WITH cells AS (
    SELECT table_name, "column", cell, 1 AS one FROM typed_cells
    UNION ALL SELECT 'dim_product', 'product_id', product_id, 1 FROM dim_product
    UNION ALL SELECT 'dim_store', 'store_id', store_id, 1 FROM dim_store
    UNION ALL SELECT 'dim_supplier', 'supplier_id', supplier_id, 1 FROM dim_supplier
    UNION ALL SELECT 'dim_warehouse', 'warehouse_id', warehouse_id, 1 FROM dim_warehouse
    UNION ALL SELECT 'dim_date', 'date_id', date_id::varchar, 1 FROM date_dimension
    UNION ALL SELECT 'dim_date', 'date', date::varchar, 1 FROM date_dimension
), own_keys (table_name, "column") AS (VALUES
    ('fact_sales', 'sale_id'), ('fact_inventory', 'inventory_id'),
    ('fact_purchase_orders', 'po_id'), ('fact_shipments', 'shipment_id'),
    ('fact_inventory_aging', 'lot_id'), ('dim_product', 'product_id'), ('dim_store', 'store_id'),
    ('dim_supplier', 'supplier_id'), ('dim_warehouse', 'warehouse_id'),
    ('dim_date', 'date_id'), ('dim_date', 'date')
), foreign_keys AS (
    SELECT table_name, unnest(names) AS "column" FROM (VALUES
        ('fact_sales', ['date_id', 'product_id', 'store_id']),
        ('fact_inventory', ['date_id', 'product_id', 'warehouse_id']),
        ('fact_purchase_orders', ['date_id', 'supplier_id', 'product_id', 'warehouse_id']),
        ('fact_shipments', ['po_id', 'warehouse_id', 'store_id']),
        ('fact_inventory_aging', ['product_id', 'warehouse_id'])
    ) listed (table_name, names)
), parents AS (
    SELECT DISTINCT "column", cell, true AS is_known
    FROM cells JOIN own_keys USING (table_name, "column")
), counts AS (
    SELECT table_name, if("column" = 'date', 'UNIQUE', 'PRIMARY_KEY') AS "check", "column",
           count(one) AS rows_checked, count(one) - count(DISTINCT cell) AS violations
    FROM own_keys LEFT JOIN cells USING (table_name, "column")
    GROUP BY ALL
    UNION ALL
    SELECT table_name, 'FOREIGN_KEY', "column", count(one),
           count(one) FILTER (is_known IS NULL AND NOT (
               cell IS NULL AND table_name || '.' || "column"
                   IN ('fact_purchase_orders.date_id', 'fact_shipments.po_id')
           ))
    FROM foreign_keys
    LEFT JOIN cells USING (table_name, "column")
    LEFT JOIN parents USING ("column", cell)
    GROUP BY ALL
)
SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status FROM counts
