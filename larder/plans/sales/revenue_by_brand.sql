-- Revenue per brand.
-- uses: clean_sales
SELECT brand, sum(revenue) AS revenue
FROM clean_sales JOIN dim_product USING (product_id)
GROUP BY brand
ORDER BY 2 DESC NULLS LAST, brand NULLS FIRST
