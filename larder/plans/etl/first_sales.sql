-- The earliest typed line of each sale.
-- uses: typed_fact_sales
SELECT * FROM typed_fact_sales
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY line_no) = 1
