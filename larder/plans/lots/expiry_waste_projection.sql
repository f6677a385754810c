-- Expiry date after expiry date sells what the demand up to it has not already taken.
-- uses: inventory_aging, daily_stock
WITH RECURSIVE expiring AS (
    SELECT product_id, warehouse_id, expiry_date, remaining_shelf_life_days AS days_left, unit_cost,
           sum(remaining_units)::bigint AS units,
           row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY expiry_date) AS turn
    FROM inventory_aging
    WHERE remaining_units > 0 AND remaining_shelf_life_days > 0 AND warehouse_id IS NOT NULL
    GROUP BY 1, 2, 3, 4, 5
), demands AS MATERIALIZED (
    SELECT product_id, warehouse_id, sum(greatest(demand_units, 0)) AS demand, count(*) AS days
    FROM daily_stock GROUP BY ALL
), served (product_id, warehouse_id, turn, sold, sold_so_far) AS (
    SELECT DISTINCT product_id, warehouse_id, 0::bigint, 0::hugeint, 0::hugeint FROM expiring
    UNION ALL
    SELECT product_id, warehouse_id, expiring.turn,
           least(units, demand * days_left // days - sold_so_far) AS sold_now,
           sold_so_far + sold_now
    FROM served
    JOIN expiring USING (product_id, warehouse_id)
    JOIN demands USING (product_id, warehouse_id)
    WHERE expiring.turn = served.turn + 1
)
SELECT product_id, warehouse_id, expiry_date, days_left, units AS remaining_units,
       (units - sold)::bigint AS waste_units,
       (waste_units * unit_cost)::decimal(38,2) AS waste_value,
       sold IS NOT NULL AS has_stock_record
FROM expiring LEFT JOIN served USING (product_id, warehouse_id, turn)
