-- Stock and use of capacity per warehouse and day.
-- uses: daily_stock
SELECT warehouse_id, date,
       count(*) AS products,
       count(*) FILTER (closing_stock > 0) AS products_in_stock,
       sum(greatest(closing_stock, 0))::bigint AS stock_units,
       coalesce(sum(greatest(closing_stock, 0) * unit_cost), 0) AS stock_value,
       CASE WHEN capacity_units > 0 THEN stock_units / capacity_units END AS utilization
FROM daily_stock
GROUP BY warehouse_id, date, capacity_units
