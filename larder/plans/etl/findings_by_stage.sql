-- The count of every check over all typed lines (raw) and over the earliest per key (cleaned).
-- uses: checked_columns, typed_cells
WITH stages (stage) AS (VALUES ('raw'), ('cleaned')),
staged AS (SELECT * FROM typed_cells, stages WHERE is_first OR stage = 'raw'),
order_ids AS (SELECT DISTINCT po_id, true AS is_order FROM typed_fact_purchase_orders)
SELECT stage, table_name, "check", "column",
       count(line_no) AS rows_checked,
       CASE "check"
           WHEN 'NULL_CHECK' THEN count(line_no) - count(cell)
           WHEN 'NEGATIVE_VALUE_CHECK' THEN count(*) FILTER (try_cast(cell AS double) < 0)
           WHEN 'RANGE_CHECK' THEN count(*) FILTER (try_cast(cell AS double) NOT BETWEEN 0 AND 1)
           WHEN 'FOREIGN_KEY_CHECK' THEN count(line_no) FILTER (is_order IS NULL)
           ELSE count(line_no) - count(DISTINCT [cell]) FILTER (line_no IS NOT NULL)
       END AS violations
FROM (SELECT * FROM checked_columns, stages)
LEFT JOIN staged USING (stage, table_name, "column")
LEFT JOIN order_ids ON cell IS NOT DISTINCT FROM po_id
GROUP BY stage, table_name, "check", "column"
