-- Findings on all typed lines, and the values that were present but could not be read.
-- uses: findings_by_stage
WITH lines AS (
    SELECT 'fact_sales' AS table_name, * FROM fact_sales
    UNION ALL BY NAME SELECT 'fact_inventory' AS table_name, * FROM fact_inventory
    UNION ALL BY NAME SELECT 'fact_purchase_orders' AS table_name, * FROM fact_purchase_orders
    UNION ALL BY NAME SELECT 'fact_shipments' AS table_name, * FROM fact_shipments
    UNION ALL BY NAME SELECT 'fact_inventory_aging' AS table_name, * FROM fact_inventory_aging
), present AS (
    SELECT table_name, "column", count(*) AS present_values
    FROM lines UNPIVOT (cell FOR "column" IN (COLUMNS(* EXCLUDE (table_name, line_no))))
    WHERE cell NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None',
                       '<NA>', '#N/A', '#NA', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN',
                       '-1.#QNAN')
    GROUP BY ALL
), counts AS (
    SELECT table_name, "check", "column", rows_checked, violations
    FROM findings_by_stage WHERE stage = 'raw'
    UNION ALL
    SELECT table_name, 'TYPE_CHECK', "column", rows_checked,
           coalesce(present_values, 0) - (rows_checked - violations)
    FROM findings_by_stage LEFT JOIN present USING (table_name, "column")
    WHERE stage = 'raw' AND "check" = 'NULL_CHECK'
      AND ("column" = 'date_id' OR NOT ends_with("column", '_id'))
      AND "column" NOT IN ('order_status', 'age_bucket', 'expiry_risk')
)
SELECT table_name, "check", "column",
       violations::varchar AS value,
       ((violations * 100000 // greatest(rows_checked, 1)) * 0.001)::decimal(5,2) AS percentage,
       CASE WHEN violations = 0 THEN 'PASS' WHEN "check" = 'NULL_CHECK' THEN 'WARNING'
            ELSE 'FAIL' END AS status
FROM counts
