-- The stock record beside the flows, day by day, summed to months.
-- uses: daily_stock, warehouse_daily_flows, date_dimension
SELECT product_id, warehouse_id, date_trunc('month', date)::date AS month,
       count(record.line_no) AS stock_days,
       count(*) - count(record.line_no) AS unrecorded_days,
       coalesce(sum(record.demand_units), 0)::bigint AS recorded_demand,
       coalesce(sum(flows.demand_units), 0)::bigint AS till_demand,
       sum(abs(coalesce(record.demand_units, 0) - coalesce(flows.demand_units, 0)))::bigint
           AS demand_gap,
       coalesce(sum(record.received_units), 0)::bigint AS recorded_receipts,
       coalesce(sum(flows.received_units), 0)::bigint AS carrier_receipts,
       sum(abs(coalesce(record.received_units, 0) - coalesce(flows.received_units, 0)))::bigint
           AS receipt_gap
FROM daily_stock record FULL JOIN warehouse_daily_flows flows USING (product_id, warehouse_id, date)
WHERE date IN (SELECT date FROM date_dimension)
  AND product_id IN (SELECT product_id FROM dim_product)
  AND warehouse_id IN (SELECT warehouse_id FROM dim_warehouse)
GROUP BY 1, 2, 3
