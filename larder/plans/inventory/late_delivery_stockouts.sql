-- Each late delivery joined to the stock days of its wait.
-- uses: clean_shipments, daily_stock
SELECT late.line_no, shipment_id, supplier_id,
       (actual_delivery_date - expected_delivery_date)::int AS delay_days,
       count(stock.date) AS stock_days,
       count(*) FILTER (stock.stockout_units > 0) AS stockout_days,
       sum(greatest(stock.stockout_units, 0))::bigint AS stockout_units
FROM clean_shipments late
LEFT JOIN daily_stock stock
       ON stock.product_id = late.product_id AND stock.warehouse_id = late.warehouse_id
      AND stock.date >= expected_delivery_date AND stock.date < actual_delivery_date
WHERE actual_delivery_date > expected_delivery_date
  AND late.product_id IN (SELECT product_id FROM dim_product)
  AND late.warehouse_id IN (SELECT warehouse_id FROM dim_warehouse)
GROUP BY 1, 2, 3, 4
