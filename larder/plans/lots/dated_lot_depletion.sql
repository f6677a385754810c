-- Lot after lot takes what the lots before it left of the sales within its life.
-- uses: receipt_lots, clean_inventory
WITH RECURSIVE lots AS (
    SELECT *, row_number() OVER (PARTITION BY product_id, warehouse_id
                                 ORDER BY receipt_date, line_no) AS turn
    FROM receipt_lots
    WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL AND receipt_date IS NOT NULL
), sales AS (
    SELECT product_id, warehouse_id, date,
           sum(sum(sold_units)) OVER (PARTITION BY product_id, warehouse_id ORDER BY date) AS so_far
    FROM clean_inventory WHERE sold_units > 0 AND date IS NOT NULL
    GROUP BY product_id, warehouse_id, date
), lives AS MATERIALIZED (
    SELECT product_id, warehouse_id, turn, received_units,
           coalesce(max(so_far) FILTER (date < receipt_date), 0) AS before_receipt,
           coalesce(max(so_far) FILTER (expiry_date IS NULL OR date < expiry_date), 0)
               AS before_expiry
    FROM lots LEFT JOIN sales USING (product_id, warehouse_id)
    GROUP BY ALL
), served (product_id, warehouse_id, turn, first_unit, last_unit) AS (
    SELECT DISTINCT product_id, warehouse_id, 0::bigint, 0::hugeint, 0::hugeint FROM lots
    UNION ALL
    SELECT product_id, warehouse_id, lives.turn,
           greatest(last_unit, before_receipt) AS begins,
           greatest(begins, least(begins + received_units, before_expiry))
    FROM served JOIN lives USING (product_id, warehouse_id)
    WHERE lives.turn = served.turn + 1
)
SELECT lot_id, product_id, warehouse_id, received_units,
       (last_unit - first_unit)::bigint AS sold_units,
       if(expiry_date <= today, received_units - sold_units, 0) AS expired_units,
       received_units - sold_units - expired_units AS remaining_units,
       (SELECT min(date) FROM sales
        WHERE sales.product_id = lots.product_id AND sales.warehouse_id = lots.warehouse_id
          AND so_far >= last_unit AND last_unit - first_unit = received_units) AS sold_out_date
FROM lots JOIN served USING (product_id, warehouse_id, turn),
     (SELECT max(date) AS today FROM clean_inventory)
