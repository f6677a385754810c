-- Every check of the quality report, with its table and column.
WITH feed_columns AS (
    SELECT 'fact_sales' AS table_name, column_name FROM (DESCRIBE fact_sales)
    UNION ALL SELECT 'fact_inventory', column_name FROM (DESCRIBE fact_inventory)
    UNION ALL SELECT 'fact_purchase_orders', column_name FROM (DESCRIBE fact_purchase_orders)
    UNION ALL SELECT 'fact_shipments', column_name FROM (DESCRIBE fact_shipments)
    UNION ALL SELECT 'fact_inventory_aging', column_name FROM (DESCRIBE fact_inventory_aging)
), non_negative (table_name, names) AS (VALUES
    ('fact_sales', ['quantity_sold', 'sales_amount']),
    ('fact_inventory', ['opening_stock', 'received_units', 'sold_units', 'closing_stock',
                        'damaged_units', 'expired_units', 'stockout_units']),
    ('fact_purchase_orders', ['ordered_quantity', 'received_quantity', 'unit_cost']),
    ('fact_shipments', ['quantity_shipped', 'quantity_delivered', 'damage_units', 'shipping_cost']),
    ('fact_inventory_aging', ['remaining_units', 'inventory_value'])
)
SELECT table_name, 'NULL_CHECK' AS "check", column_name AS "column"
FROM feed_columns WHERE column_name <> 'line_no'
UNION ALL SELECT table_name, 'NEGATIVE_VALUE_CHECK', unnest(names) FROM non_negative
UNION ALL VALUES
    ('fact_sales', 'RANGE_CHECK', 'discount'),
    ('fact_shipments', 'RANGE_CHECK', 'fill_rate'),
    ('fact_shipments', 'FOREIGN_KEY_CHECK', 'po_id'),
    ('fact_sales', 'DUPLICATE_CHECK', 'sale_id'),
    ('fact_inventory', 'DUPLICATE_CHECK', 'inventory_id'),
    ('fact_purchase_orders', 'DUPLICATE_CHECK', 'po_id'),
    ('fact_shipments', 'DUPLICATE_CHECK', 'shipment_id'),
    ('fact_inventory_aging', 'DUPLICATE_CHECK', 'lot_id')
