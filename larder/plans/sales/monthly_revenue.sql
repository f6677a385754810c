-- Revenue per calendar month.
-- uses: clean_sales, date_dimension
SELECT year, month_name, sum(revenue) AS revenue
FROM clean_sales JOIN date_dimension USING (date_id)
GROUP BY year, month, month_name
ORDER BY year, month
