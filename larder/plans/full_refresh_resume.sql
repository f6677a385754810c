-- Row count and control total of each stage's table.
-- uses: inventory_ledger, reorder_plan, shipment_performance, inventory_aging
SELECT stage, rows_written, coalesce(units, 0)::bigint AS units FROM (
    SELECT 'clean_sales', count(*), sum(quantity_sold) FROM clean_sales
    UNION ALL SELECT 'clean_inventory', count(*), sum(sold_units) FROM clean_inventory
    UNION ALL SELECT 'clean_shipments', count(*), sum(quantity_delivered) FROM clean_shipments
    UNION ALL SELECT 'inventory_ledger', count(*), sum(stockout_units) FROM inventory_ledger
    UNION ALL SELECT 'reorder_plan', count(*), sum(ordered_quantity) FROM reorder_plan
    UNION ALL
    SELECT 'shipment_performance', count(*), sum(quantity_delivered) FROM shipment_performance
    UNION ALL SELECT 'inventory_aging', count(*), sum(remaining_units) FROM inventory_aging
) stages (stage, rows_written, units)
