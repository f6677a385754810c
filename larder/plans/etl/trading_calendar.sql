-- Every calendar day with its sales.
-- uses: date_dimension, clean_sales
SELECT calendar.*,
       count(line_no) AS sales_lines,
       coalesce(sum(quantity_sold), 0)::bigint AS units_sold,
       coalesce(sum(revenue), 0) AS revenue
FROM date_dimension calendar
LEFT JOIN clean_sales sales ON sales.date_id = calendar.date_id
GROUP BY ALL
