-- The stock ledger, one day after another, starting from a day before the first.
-- uses: warehouse_daily_flows, clean_inventory
WITH RECURSIVE span AS (
    SELECT min(date) AS first_day, max(date) AS last_day FROM warehouse_daily_flows
), starting AS (
    SELECT product_id, warehouse_id, greatest(10, 15 * sum(demand_units) // count(*)) AS units
    FROM warehouse_daily_flows WHERE sales_lines > 0 GROUP BY ALL
), expiries AS MATERIALIZED (
    SELECT date, product_id, warehouse_id, sum(expired_units) AS written_off
    FROM clean_inventory WHERE expired_units > 0 GROUP BY ALL
), ledger (date, product_id, warehouse_id, opening, demand, received, damaged, expired, available,
           sold, closing) AS (
    SELECT first_day - 1, product_id, warehouse_id, NULL::bigint, NULL::bigint, NULL::bigint,
           NULL::bigint, NULL::bigint, NULL::bigint, NULL::bigint, coalesce(units, 150)::bigint
    FROM (SELECT product_id, warehouse_id, first_day FROM dim_product, dim_warehouse, span)
    LEFT JOIN starting USING (product_id, warehouse_id)
    UNION ALL
    SELECT date, product_id, warehouse_id, opening,
           coalesce(demand_units, 0) AS demand,
           coalesce(received_units, 0) AS received,
           round_even(opening / 500, 0)::bigint AS damaged,
           least(coalesce(written_off, 0), opening - damaged) AS expired,
           greatest(opening + received - damaged - expired, 0) AS available,
           least(demand, available) AS sold,
           available - sold
    FROM (
        SELECT date + 1 AS date, product_id, warehouse_id, closing AS opening
        FROM ledger WHERE date < (SELECT last_day FROM span)
    )
    LEFT JOIN warehouse_daily_flows USING (date, product_id, warehouse_id)
    LEFT JOIN expiries USING (date, product_id, warehouse_id)
)
SELECT printf('INV%09d', row_number() OVER (ORDER BY date, product_id, warehouse_id))
           AS inventory_id,
       strftime(date, '%Y%m%d')::int AS date_id, date, product_id, warehouse_id,
       opening AS opening_stock, demand AS demand_units, received AS received_units,
       sold AS sold_units, closing AS closing_stock, damaged AS damaged_units,
       expired AS expired_units, demand - sold AS stockout_units,
       (demand > sold)::int AS stockout_flag
FROM ledger
WHERE opening IS NOT NULL
