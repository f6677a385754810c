-- Totals and mean percentages of the measured shipments.
-- uses: shipment_performance
SELECT count(*) AS shipments,
       coalesce(sum(ordered_quantity), 0)::bigint AS ordered_units,
       coalesce(sum(quantity_shipped), 0)::bigint AS shipped_units,
       coalesce(sum(quantity_delivered), 0)::bigint AS delivered_units,
       coalesce(sum(damage_units), 0)::bigint AS damaged_units,
       coalesce(sum(shipping_cost), 0) AS shipping_cost,
       100 * avg(fill_rate) AS fill_pct,
       100 * avg(otif_flag) AS otif_pct,
       100 * avg(late_shipment_flag) AS late_pct,
       100 * avg(damage_rate) AS damage_pct
FROM shipment_performance
