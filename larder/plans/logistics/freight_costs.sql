-- Tariff against invoices per month, warehouse and lane.
-- uses: shipment_performance
SELECT date_trunc('month', actual_delivery_date)::date AS month, warehouse_id, shipping_region,
       count(*) AS shipments,
       sum(quantity_shipped)::bigint AS shipped_units,
       sum(shipping_cost) AS tariff_cost,
       coalesce(sum(invoice), 0) AS invoiced_cost,
       count(*) FILTER (invoice > shipping_cost) AS overcharged,
       coalesce(sum(invoice - shipping_cost) FILTER (invoice > shipping_cost), 0) AS overcharge
FROM shipment_performance
JOIN (SELECT line_no, shipping_cost AS invoice FROM clean_shipments) USING (line_no)
GROUP BY 1, 2, 3
