-- Pairs whose last stock exceeds 60 days of mean demand.
-- uses: daily_stock
SELECT product_id, warehouse_id, last_day AS date, last_stock AS closing_stock,
       demand / days AS daily_demand,
       last_stock / nullif(daily_demand, 0) AS coverage_days,
       (last_stock - 60 * demand // days)::bigint AS excess_units,
       (excess_units * unit_cost)::decimal(38,2) AS excess_value
FROM (
    SELECT product_id, warehouse_id, unit_cost, max(date) AS last_day, count(*) AS days,
           arg_max(greatest(closing_stock, 0), date) AS last_stock,
           sum(greatest(demand_units, 0)) AS demand
    FROM daily_stock GROUP BY ALL
)
WHERE last_stock::hugeint * days > 60 * demand
