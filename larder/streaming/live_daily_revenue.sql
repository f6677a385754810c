-- Sales per day and store region.
-- uses: clean_sales
SELECT date, region,
       count(*) AS sales_lines,
       coalesce(sum(sales_amount), 0) AS revenue,
       coalesce(sum(quantity_sold), 0)::bigint AS units_sold
FROM clean_sales LEFT JOIN dim_store USING (store_id)
WHERE date IS NOT NULL
GROUP BY date, region
