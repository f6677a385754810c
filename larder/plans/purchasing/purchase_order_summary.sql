-- Totals of the repaired orders.
-- uses: purchase_order_repair
SELECT count(*) AS orders,
       coalesce(sum(ordered_quantity), 0)::bigint AS ordered_units,
       coalesce(sum(received_quantity), 0)::bigint AS received_units,
       coalesce(sum(ordered_quantity * unit_cost), 0) AS order_value,
       count(DISTINCT supplier_id) AS suppliers,
       count(DISTINCT product_id) AS products,
       count(DISTINCT warehouse_id) AS warehouses
FROM purchase_order_repair
