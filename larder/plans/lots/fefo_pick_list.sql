-- Unexpired counted lots, ranked by expiry and by receipt.
-- uses: clean_aging
SELECT line_no, lot_id, product_id, warehouse_id, expiry_date, remaining_units,
       (expiry_date - today)::int AS days_left,
       row_number() OVER by_expiry AS pick_rank,
       row_number() OVER by_receipt AS fifo_rank,
       (sum(remaining_units) OVER by_expiry - remaining_units)::bigint AS units_ahead
FROM clean_aging, (SELECT max(analysis_date) AS today FROM clean_aging)
WHERE product_id IS NOT NULL AND warehouse_id IS NOT NULL
  AND remaining_units > 0 AND expiry_date > today
WINDOW by_expiry AS (PARTITION BY product_id, warehouse_id
                     ORDER BY expiry_date, receipt_date NULLS LAST, line_no),
       by_receipt AS (PARTITION BY product_id, warehouse_id
                      ORDER BY receipt_date NULLS LAST, line_no)
