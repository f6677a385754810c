-- Sales, stock, purchasing and logistics per month.
-- uses: clean_sales, clean_inventory, purchase_order_repair, shipment_performance
WITH events AS (
    SELECT date, revenue AS earned, quantity_sold FROM clean_sales
    UNION ALL BY NAME SELECT date, stockout_units AS unmet, demand_units FROM clean_inventory
    UNION ALL BY NAME
    SELECT order_date AS date, ordered_quantity * unit_cost AS spent FROM purchase_order_repair
    UNION ALL BY NAME
    SELECT actual_delivery_date AS date, shipping_cost AS freight, fill_rate AS fill,
           on_time_flag, otif_flag
    FROM shipment_performance
)
SELECT date_trunc('month', date)::date AS month,
       coalesce(sum(earned), 0) AS revenue,
       coalesce(sum(quantity_sold), 0)::bigint AS units_sold,
       coalesce(sum(unmet), 0)::bigint AS stockout_units,
       stockout_units / greatest(sum(demand_units), 1) AS stockout_rate,
       count(spent) AS orders,
       coalesce(sum(spent), 0) AS order_value,
       count(freight) AS shipments,
       coalesce(sum(freight), 0) AS shipping_cost,
       avg(fill) AS fill_rate,
       avg(on_time_flag) AS on_time_rate,
       avg(otif_flag) AS otif_rate
FROM events
WHERE date IS NOT NULL
GROUP BY 1
