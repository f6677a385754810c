-- Runs of stockout days: a new one starts wherever the day before was not one.
-- uses: daily_stock
WITH short AS (
    SELECT *, lag(date) OVER pair IS DISTINCT FROM date - 1 AS starts
    FROM daily_stock WHERE stockout_units > 0
    WINDOW pair AS (PARTITION BY product_id, warehouse_id ORDER BY date)
), runs AS (
    SELECT *, max(date) FILTER (starts) OVER (PARTITION BY product_id, warehouse_id ORDER BY date)
                  AS start_date
    FROM short
)
SELECT product_id, warehouse_id, start_date, max(date) AS end_date, count(*)::int AS days,
       sum(stockout_units)::bigint AS stockout_units,
       sum(stockout_units * selling_price) AS lost_revenue
FROM runs
GROUP BY product_id, warehouse_id, start_date
