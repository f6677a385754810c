-- Units per sales line of each product, relative to the mean product.
-- uses: clean_sales
SELECT product_id,
       count(*) AS sales_lines,
       sum(quantity_sold)::bigint AS units,
       avg(quantity_sold) AS units_per_line,
       avg(quantity_sold) / avg(avg(quantity_sold)) OVER () AS popularity
FROM clean_sales JOIN dim_product USING (product_id)
WHERE quantity_sold > 0
GROUP BY product_id
