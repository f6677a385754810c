-- Transactions and revenue per promotion flag.
-- uses: clean_sales
SELECT promotion_flag, count(*) AS transactions, sum(revenue) AS revenue
FROM clean_sales
GROUP BY promotion_flag
