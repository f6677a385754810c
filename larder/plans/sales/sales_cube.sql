-- Sales for every subset of year, category, region and store type.
-- uses: clean_sales
SELECT grouping(year, category, region, store_type)::int AS level,
       year, category, region, store_type,
       count(*) AS sales_lines,
       coalesce(sum(revenue), 0) AS revenue,
       coalesce(sum(quantity_sold), 0)::bigint AS units_sold,
       count(DISTINCT product_id) AS products
FROM (SELECT *, year(date)::int AS year FROM clean_sales WHERE date IS NOT NULL)
JOIN dim_product USING (product_id)
JOIN dim_store USING (store_id)
GROUP BY CUBE (year, category, region, store_type)
HAVING count(*) > 0
