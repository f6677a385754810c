-- Bad lines per store, repeats included.
-- uses: typed_fact_sales
WITH judged AS (
    SELECT store_id,
           sale_id || date_id || date || product_id || store_id || quantity_sold || unit_price
               || discount || sales_amount || promotion_flag IS NULL AS has_null,
           quantity_sold < 0 OR sales_amount < 0 AS is_negative,
           discount NOT BETWEEN 0 AND 1 AS is_out_of_range,
           (product_id IN (SELECT product_id FROM dim_product)) IS NOT TRUE AS is_orphan
    FROM typed_fact_sales
)
SELECT store_id,
       count(*) AS lines,
       count(*) FILTER (has_null) AS null_lines,
       count(*) FILTER (is_negative) AS negative_lines,
       count(*) FILTER (is_out_of_range) AS range_lines,
       count(*) FILTER (is_orphan) AS orphan_lines,
       count(*) FILTER (is_negative OR is_out_of_range OR is_orphan) AS failed_lines,
       CASE WHEN failed_lines > 0 THEN 'FAIL' WHEN null_lines > 0 THEN 'WARNING' ELSE 'PASS' END
           AS status
FROM judged
GROUP BY store_id
