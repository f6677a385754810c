-- Each supplier's orders, deliveries and lead times.
-- uses: purchase_order_repair, shipment_performance
WITH ordering AS (
    SELECT supplier_id, count(*) AS order_count, sum(ordered_quantity * unit_cost) AS value
    FROM purchase_order_repair GROUP BY supplier_id
), shipping AS (
    SELECT supplier_id, count(*) AS loads, sum(shipping_cost) AS freight,
           avg(on_time_flag) AS on_time_rate, avg(otif_flag) AS otif_rate,
           sum(quantity_delivered) / sum(ordered_quantity) AS fill_rate,
           sum(damage_units) / nullif(sum(quantity_shipped), 0) AS damage_rate
    FROM shipment_performance GROUP BY supplier_id
), leads AS (
    SELECT loads.supplier_id, actual_delivery_date - order_date AS lead_days,
           count(*) OVER (PARTITION BY loads.supplier_id ORDER BY lead_days) AS not_longer,
           count(*) OVER (PARTITION BY loads.supplier_id) AS measured
    FROM shipment_performance loads JOIN purchase_order_repair USING (po_id)
    WHERE actual_delivery_date >= order_date
), lead_times AS (
    SELECT supplier_id, avg(lead_days) AS mean_lead_days,
           min(lead_days) FILTER (not_longer >= 0.9 * measured)::int AS p90_lead_days
    FROM leads GROUP BY supplier_id
)
SELECT supplier_id, coalesce(order_count, 0) AS orders, coalesce(value, 0) AS order_value,
       coalesce(loads, 0) AS shipments, coalesce(freight, 0) AS shipping_cost,
       on_time_rate, otif_rate, fill_rate, damage_rate, mean_lead_days, p90_lead_days
FROM dim_supplier
LEFT JOIN ordering USING (supplier_id)
LEFT JOIN shipping USING (supplier_id)
LEFT JOIN lead_times USING (supplier_id)
