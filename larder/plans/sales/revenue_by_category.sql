-- Revenue and units per product category.
-- uses: clean_sales
SELECT category, sum(revenue) AS revenue, sum(quantity_sold)::bigint AS units_sold
FROM clean_sales JOIN dim_product USING (product_id)
GROUP BY category
ORDER BY 2 DESC NULLS LAST, category NULLS FIRST
