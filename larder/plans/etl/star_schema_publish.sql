-- Rows loaded into and rejected from each published table.
-- uses: date_dimension, clean_sales, clean_inventory, clean_purchase_orders
-- uses: clean_shipments, clean_aging
WITH days AS (SELECT date_id FROM date_dimension),
products AS (SELECT product_id FROM dim_product),
stores AS (SELECT store_id FROM dim_store),
suppliers AS (SELECT supplier_id FROM dim_supplier),
warehouses AS (SELECT warehouse_id FROM dim_warehouse),
orders AS (
    SELECT po_id FROM clean_purchase_orders
    WHERE po_id IS NOT NULL AND (date_id IS NULL OR date_id IN (FROM days))
      AND supplier_id IN (FROM suppliers) AND product_id IN (FROM products)
      AND warehouse_id IN (FROM warehouses)
), counts (table_name, rows_loaded, rows_offered) AS (
    SELECT 'fact_sales', count(sale_id), (SELECT count(*) FROM clean_sales) FROM clean_sales
    WHERE date_id IN (FROM days) AND product_id IN (FROM products) AND store_id IN (FROM stores)
    UNION ALL
    SELECT 'fact_inventory', count(inventory_id), (SELECT count(*) FROM clean_inventory)
    FROM clean_inventory
    WHERE date_id IN (FROM days) AND product_id IN (FROM products)
      AND warehouse_id IN (FROM warehouses)
    UNION ALL
    SELECT 'fact_purchase_orders', count(*), (SELECT count(*) FROM clean_purchase_orders)
    FROM orders
    UNION ALL
    SELECT 'fact_shipments', count(shipment_id), (SELECT count(*) FROM clean_shipments)
    FROM clean_shipments
    WHERE (po_id IS NULL OR po_id IN (FROM orders)) AND warehouse_id IN (FROM warehouses)
      AND store_id IN (FROM stores)
    UNION ALL
    SELECT 'fact_inventory_aging', count(lot_id), (SELECT count(*) FROM clean_aging)
    FROM clean_aging
    WHERE product_id IN (FROM products) AND warehouse_id IN (FROM warehouses)
    UNION ALL SELECT 'dim_date', count(*), count(*) FROM days
    UNION ALL SELECT 'dim_product', count(*), count(*) FROM products
    UNION ALL SELECT 'dim_store', count(*), count(*) FROM stores
    UNION ALL SELECT 'dim_supplier', count(*), count(*) FROM suppliers
    UNION ALL SELECT 'dim_warehouse', count(*), count(*) FROM warehouses
)
SELECT table_name, rows_loaded, rows_offered - rows_loaded AS rows_rejected FROM counts
