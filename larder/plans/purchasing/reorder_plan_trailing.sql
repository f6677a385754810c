-- Orders raised against the mean demand of the last 30 days.
-- uses: stock_reviews
SELECT line_no, order_date, product_id, warehouse_id, supplier_id,
       recent_demand / recent_days AS daily_demand,
       greatest(100, least(recent_demand * (370 + 12 * lead_time_days) - stock * 10 * recent_days,
                           recent_demand * 600) // (10 * recent_days))::bigint AS ordered_quantity
FROM stock_reviews
WHERE recent_demand > 0 AND stock * recent_days < recent_demand * (lead_time_days + 12)
