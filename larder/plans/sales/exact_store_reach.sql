-- The exact counts that the store reach estimates aim at.
-- uses: typed_fact_sales
SELECT product_id, date_trunc('month', date)::date AS month,
       count(*) AS sales_lines, count(DISTINCT store_id) AS stores
FROM typed_fact_sales JOIN dim_product USING (product_id)
WHERE quantity_sold > 0 AND date IS NOT NULL AND store_id IS NOT NULL
GROUP BY product_id, ROLLUP (month)
