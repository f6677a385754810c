-- The inventory fact. The rate is cut off after seven places and then rounded to six.
-- uses: first_stock_records
SELECT *,
       try_cast(closing_stock AS decimal(18,2)) AS inventory_value,
       try_cast(CASE WHEN demand_units > 0
                     THEN (stockout_units::hugeint * 10000000 // demand_units) * 0.0000001
                     ELSE 0 END AS decimal(12,6)) AS stockout_rate
FROM first_stock_records
