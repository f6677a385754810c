-- The reorder policy replayed one day after another, with the orders placed so far as a list.
-- uses: daily_stock, supplier_choice
WITH RECURSIVE pairs AS (
    SELECT product_id, warehouse_id, lead_time_days AS lead, min(date) AS first_day,
           max(date) - min(date) + 1 AS days, sum(greatest(demand_units, 0)) AS demand
    FROM daily_stock JOIN supplier_choice USING (warehouse_id)
    GROUP BY ALL HAVING demand > 0
), demands AS MATERIALIZED (
    SELECT product_id, warehouse_id, date - first_day AS day, demand_units
    FROM daily_stock JOIN pairs USING (product_id, warehouse_id)
), replay (product_id, warehouse_id, day, wanted, damaged, available, sold, stock, ordered, placed)
AS (
    SELECT product_id, warehouse_id, -1, 0::bigint, 0::bigint, 0::bigint, 0::bigint,
           greatest(10, 15 * demand // days)::bigint, 0::bigint, []::bigint[]
    FROM pairs
    UNION ALL
    SELECT product_id, warehouse_id, day,
           greatest(demand_units, 0) AS wanted,
           round_even(opening / 500, 0)::bigint AS damaged,
           opening - damaged + coalesce(earlier[lead], 0) AS available,
           least(wanted, available) AS sold,
           available - sold AS stock,
           if(day % 7 = 0 AND stock::hugeint * days < demand * (lead + 12),
              greatest(100, least(demand * (370 + 12 * lead) - stock::hugeint * 10 * days,
                                  demand * 600) // (10 * days)),
              0)::bigint AS ordered,
           list_prepend(ordered, earlier[:lead])
    FROM (
        SELECT product_id, warehouse_id, day + 1 AS day, stock AS opening, placed AS earlier
        FROM replay
    )
    JOIN pairs USING (product_id, warehouse_id)
    LEFT JOIN demands USING (product_id, warehouse_id, day)
    WHERE day < days
)
SELECT product_id, warehouse_id,
       count(*) AS days,
       sum(wanted)::bigint AS demand_units,
       sum(sold)::bigint AS sold_units,
       sum(damaged)::bigint AS damaged_units,
       count(*) FILTER (ordered > 0) AS orders,
       sum(ordered)::bigint AS ordered_units,
       count(*) FILTER (sold < wanted) AS stockout_days,
       arg_max(stock, day) AS closing_stock
FROM replay
WHERE day >= 0
GROUP BY product_id, warehouse_id
