-- Lots after each pair's total sales, graded as of the last stock day.
-- uses: receipt_lots, clean_inventory
WITH sales AS (
    SELECT product_id, warehouse_id, sum(sold_units) AS sold
    FROM clean_inventory WHERE sold_units > 0 GROUP BY ALL
), queued AS (
    SELECT *, (SELECT max(date) FROM clean_inventory) AS analysis_date,
           sum(received_units) OVER (PARTITION BY product_id, warehouse_id
                                     ORDER BY receipt_date NULLS LAST, line_no)
               - received_units AS units_before
    FROM receipt_lots LEFT JOIN sales USING (product_id, warehouse_id)
)
SELECT lot_id, shipment_id, po_id, product_id, warehouse_id, receipt_date, expiry_date,
       received_units,
       (received_units - least(received_units, greatest(sold - units_before, 0)))::bigint
           AS remaining_units,
       unit_cost, shelf_life_days, analysis_date,
       if(analysis_date < receipt_date, 0, analysis_date - receipt_date)::int AS age_days,
       (expiry_date - analysis_date)::int AS remaining_shelf_life_days,
       CASE WHEN age_days > 180 THEN '180+ Days' WHEN age_days > 90 THEN '91-180 Days'
            WHEN age_days > 60 THEN '61-90 Days' WHEN age_days > 30 THEN '31-60 Days'
            WHEN age_days >= 0 THEN '0-30 Days' END AS age_bucket,
       CASE WHEN remaining_shelf_life_days > 0.50 * greatest(shelf_life_days, 1) THEN 'LOW'
            WHEN remaining_shelf_life_days > 0.25 * greatest(shelf_life_days, 1) THEN 'MEDIUM'
            WHEN remaining_shelf_life_days > 0.10 * greatest(shelf_life_days, 1) THEN 'HIGH'
            WHEN remaining_shelf_life_days > 0 THEN 'CRITICAL'
            WHEN remaining_shelf_life_days <= 0 THEN 'EXPIRED'
            ELSE 'UNKNOWN' END AS expiry_risk,
       (remaining_units * unit_cost)::decimal(38,2) AS inventory_value,
       if(expiry_risk IN ('EXPIRED', 'CRITICAL', 'HIGH'), inventory_value, 0) AS expiry_risk_value
FROM queued
