-- Delivered loads measured from their quantities and dates.
-- uses: clean_shipments, lanes
WITH loads AS (
    SELECT line_no, shipment_id, po_id, supplier_id, product_id, warehouse_id,
           actual_delivery_date, ordered_quantity, shipping_region,
           greatest(least(quantity_shipped, ordered_quantity), 0) AS shipped,
           greatest(least(coalesce(damage_units, 0), shipped), 0) AS damaged,
           actual_delivery_date - expected_delivery_date AS days_late
    FROM clean_shipments JOIN lanes USING (supplier_id, warehouse_id)
    WHERE days_late IS NOT NULL AND ordered_quantity > 0 AND quantity_shipped IS NOT NULL
)
SELECT line_no, shipment_id, po_id, supplier_id, product_id, warehouse_id, actual_delivery_date,
       ordered_quantity, shipped AS quantity_shipped, damaged AS damage_units,
       shipped - damaged AS quantity_delivered,
       greatest(days_late, 0)::int AS delivery_delay_days,
       ((quantity_delivered::hugeint * 100000 // ordered_quantity) * 0.00001)::decimal(12,4)
           AS fill_rate,
       if(shipped = 0, 0, (damaged::hugeint * 100000 // shipped) * 0.00001)::decimal(12,4)
           AS damage_rate,
       (days_late <= 0)::int AS on_time_flag,
       (quantity_delivered >= ordered_quantity)::int AS in_full_flag,
       on_time_flag * in_full_flag AS otif_flag,
       1 - on_time_flag AS late_shipment_flag,
       shipping_region,
       (500 + shipped * CASE shipping_region WHEN 'Local' THEN 1.50 WHEN 'Regional' THEN 2.50
                                             ELSE 4.00 END)::decimal(38,2) AS shipping_cost
FROM loads
