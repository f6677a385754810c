-- The ten product names with the least revenue.
-- uses: clean_sales
SELECT product_name, sum(quantity_sold)::bigint AS units, sum(revenue) AS revenue
FROM clean_sales JOIN dim_product USING (product_id)
GROUP BY product_name
ORDER BY 3 NULLS FIRST, product_name NULLS FIRST
LIMIT 10
