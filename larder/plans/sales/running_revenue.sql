-- Daily revenue per product with its year-to-date and four-week totals.
-- uses: clean_sales
WITH daily AS (
    SELECT product_id, date, coalesce(sum(revenue), 0) AS revenue
    FROM clean_sales JOIN dim_product USING (product_id)
    WHERE date IS NOT NULL
    GROUP BY 1, 2
)
SELECT *,
       sum(revenue) OVER (PARTITION BY product_id, year(date) ORDER BY date) AS year_to_date,
       sum(revenue) OVER (PARTITION BY product_id ORDER BY date
                          RANGE INTERVAL 27 DAY PRECEDING) AS trailing_28_days
FROM daily
