-- Totals of the earliest valid line of each sale.
-- uses: typed_fact_sales
SELECT (SELECT count(*) FROM fact_sales) AS rows_read,
       count(*) AS valid_rows,
       coalesce(sum(sales_amount), 0) AS revenue,
       coalesce(sum(quantity_sold), 0)::bigint AS units,
       count(DISTINCT product_id) AS products,
       count(DISTINCT store_id) AS stores
FROM (
    SELECT * FROM typed_fact_sales
    WHERE quantity_sold > 0 AND unit_price > 0 AND sales_amount > 0
    QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY line_no) = 1
)
