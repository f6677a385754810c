-- Promoted against regular sales of each product.
-- uses: clean_sales
SELECT product_id,
       count(*) FILTER (promotion_flag = 1) AS promoted_lines,
       count(*) FILTER (promotion_flag = 0) AS regular_lines,
       coalesce(sum(quantity_sold) FILTER (promotion_flag = 1), 0)::bigint AS promoted_units,
       coalesce(sum(quantity_sold) FILTER (promotion_flag = 0), 0)::bigint AS regular_units,
       avg(quantity_sold) FILTER (promotion_flag = 1)
           / avg(quantity_sold) FILTER (promotion_flag = 0) AS uplift,
       coalesce(sum(gross_sales - revenue) FILTER (promotion_flag = 1), 0) AS discount_given
FROM clean_sales JOIN dim_product USING (product_id)
WHERE quantity_sold > 0 AND promotion_flag IN (0, 1)
GROUP BY product_id
