-- The distinct products of each store: what its assortment sample is drawn from.
-- uses: clean_sales
SELECT store_id, list(DISTINCT product_id) AS product_ids
FROM clean_sales JOIN dim_product USING (product_id) JOIN dim_store USING (store_id)
GROUP BY store_id
