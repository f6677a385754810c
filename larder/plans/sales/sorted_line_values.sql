-- Every line's revenue per category and month, in order: what the percentiles are estimated from.
-- uses: clean_sales
SELECT category, date_trunc('month', date)::date AS month,
       list(revenue ORDER BY revenue) AS revenues
FROM clean_sales JOIN dim_product USING (product_id)
WHERE date IS NOT NULL AND revenue IS NOT NULL
GROUP BY 1, 2
