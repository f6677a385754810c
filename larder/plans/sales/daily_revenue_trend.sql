-- Revenue per calendar day.
-- uses: clean_sales, date_dimension
SELECT calendar.date, sum(revenue) AS revenue
FROM clean_sales JOIN date_dimension calendar USING (date_id)
GROUP BY calendar.date
ORDER BY calendar.date
