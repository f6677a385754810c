-- Orders raised against mean demand; quantities are worked out in tenths of a day.
-- uses: stock_reviews
SELECT line_no,
       printf('PO%08d', row_number() OVER (ORDER BY order_date, line_no)) AS po_id,
       order_date, supplier_id, product_id, warehouse_id,
       greatest(100, least(demand * (370 + 12 * lead_time_days) - stock * 10 * days, demand * 600)
                     // (10 * days))::bigint AS ordered_quantity,
       unit_cost,
       ((demand * (7000 + 1200 * lead_time_days) // days) * 0.001)::decimal(38,2) AS reorder_point,
       ((demand * 200 * lead_time_days // days) * 0.001)::decimal(38,2) AS safety_stock,
       lead_time_days,
       order_date + lead_time_days AS expected_delivery_date
FROM stock_reviews
WHERE demand > 0 AND stock * days < demand * (lead_time_days + 12)
