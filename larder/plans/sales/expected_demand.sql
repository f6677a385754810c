-- Each sales line against the units that the demand factors predict.
-- uses: clean_sales, product_popularity
SELECT line_no, date, product_id, store_id, quantity_sold,
       greatest(1, 20 * popularity
                   * CASE category WHEN 'Food & Beverages' THEN 1.25 WHEN 'Packaged Foods' THEN 1.15
                                   WHEN 'Personal Care' THEN 0.85 WHEN 'Household Care' THEN 0.75
                                   ELSE 1 END)
       * CASE store_type WHEN 'Hypermarket' THEN 1.80 WHEN 'Supermarket' THEN 1.40
                         WHEN 'Modern Trade' THEN 1.25 WHEN 'General Trade' THEN 0.90
                         WHEN 'Convenience Store' THEN 0.65 ELSE 1 END
       * CASE region WHEN 'West' THEN 1.15 WHEN 'North' THEN 1.05 WHEN 'South' THEN 1.10
                     WHEN 'East' THEN 0.90 ELSE 1 END
       * [0.95, 0.90, 1.00, 1.05, 1.10, 1.00, 0.95, 1.00, 1.05, 1.25, 1.35, 1.20][month(date)]
       * if(isodow(date) >= 6, 1.20, 1)
       * if(promotion_flag = 1, 1.30, 1) AS expected_units,
       quantity_sold / expected_units AS demand_ratio
FROM clean_sales
JOIN dim_product USING (product_id)
JOIN product_popularity USING (product_id)
JOIN dim_store USING (store_id)
WHERE quantity_sold > 0 AND date IS NOT NULL
