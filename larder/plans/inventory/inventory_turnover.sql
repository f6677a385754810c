-- Turnover and losses per pair and month.
-- uses: daily_stock
SELECT product_id, warehouse_id, date_trunc('month', date)::date AS month,
       count(*) AS stock_days,
       sum(greatest(sold_units, 0))::bigint AS sold_units,
       sum(greatest(damaged_units, 0))::bigint AS damaged_units,
       sum(greatest(expired_units, 0))::bigint AS expired_units,
       avg(greatest(closing_stock, 0)) AS mean_stock,
       sum(greatest(sold_units, 0)) / nullif(mean_stock, 0) AS turnover,
       arg_max(greatest(closing_stock, 0), date) AS end_stock
FROM daily_stock
GROUP BY 1, 2, 3
