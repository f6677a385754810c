-- Intervals and sizes of each known pair's days with demand.
-- uses: warehouse_daily_flows
WITH days AS (
    SELECT product_id, warehouse_id, demand_units::hugeint AS size,
           date - lag(date) OVER (PARTITION BY product_id, warehouse_id ORDER BY date) AS gap
    FROM warehouse_daily_flows JOIN dim_product USING (product_id)
    JOIN dim_warehouse USING (warehouse_id)
    WHERE demand_units > 0
)
SELECT product_id, warehouse_id, count(*) AS demand_days, sum(size)::bigint AS units,
       avg(gap) AS mean_interval, max(gap)::int AS longest_interval,
       CASE WHEN count(*) > 1 THEN var_pop(size) / avg(size) ^ 2 END AS size_variation,
       CASE WHEN count(*) = 1 THEN 'single'
            WHEN 100 * count(*) * sum(size * size) < 149 * sum(size) * sum(size)
            THEN if(100 * sum(gap) < 132 * count(gap), 'smooth', 'intermittent')
            ELSE if(100 * sum(gap) < 132 * count(gap), 'erratic', 'lumpy') END AS pattern
FROM days
GROUP BY product_id, warehouse_id
