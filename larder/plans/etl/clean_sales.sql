-- The sales fact.
-- uses: first_sales
SELECT *,
       sales_amount AS revenue,
       try_cast(quantity_sold * unit_price::decimal(28,2) AS decimal(15,2)) AS gross_sales
FROM first_sales
