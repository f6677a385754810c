-- Each day's last record against that of the day before.
-- uses: clean_inventory
WITH days AS (
    SELECT * FROM clean_inventory
    WHERE date IS NOT NULL AND product_id IS NOT NULL AND warehouse_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY product_id, warehouse_id, date)
)
SELECT product_id, warehouse_id,
       min(date) AS first_date,
       max(date) AS last_date,
       count(*) AS reported_days,
       last_date - first_date + 1 - reported_days AS missing_days,
       count(*) FILTER (opening_stock <> closed_before) AS breaks,
       coalesce(sum(opening_stock - closed_before), 0)::bigint AS unexplained_units
FROM days
LEFT JOIN (
    SELECT product_id, warehouse_id, date + 1 AS date, closing_stock AS closed_before FROM days
) USING (product_id, warehouse_id, date)
GROUP BY product_id, warehouse_id
