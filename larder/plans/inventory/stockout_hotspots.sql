-- Warehouses and months with a higher share of stockout days than the network.
-- uses: daily_stock
WITH counted AS (
    SELECT *, date_trunc('month', date)::date AS month,
           count(*) FILTER (stockout_units > 0) OVER (PARTITION BY warehouse_id, month, product_id)
               AS product_stockouts,
           count(*) FILTER (stockout_units > 0) OVER (PARTITION BY month) AS network_stockouts,
           count(*) OVER (PARTITION BY month) AS network_days
    FROM daily_stock
)
SELECT warehouse_id, month,
       count(*) AS stock_days,
       count(*) FILTER (stockout_units > 0) AS stockout_days,
       sum(stockout_units) FILTER (stockout_units > 0)::bigint AS stockout_units,
       stockout_days / stock_days AS frequency,
       network_stockouts / network_days AS network_frequency,
       first(product_id ORDER BY product_stockouts DESC, product_id) AS worst_product_id
FROM counted
GROUP BY warehouse_id, month, network_stockouts, network_days
HAVING stockout_days * network_days > network_stockouts * stock_days
