-- The mean unit price, cut off after three places and then rounded to two.
-- uses: clean_sales
SELECT (((sum(unit_price) * 1000)::hugeint // nullif(count(unit_price), 0)) * 0.001)::decimal(12,2)
           AS average_price
FROM clean_sales
