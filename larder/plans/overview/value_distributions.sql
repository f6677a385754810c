-- Ranked counts of categories, order statuses and the ten most used suppliers.
-- uses: product_master_build, purchase_order_repair
SELECT distribution, value, count(*) AS row_count,
       row_number() OVER (PARTITION BY distribution ORDER BY count(*) DESC, value)::int AS position
FROM (
    SELECT 'category', category FROM product_master_build
    UNION ALL SELECT 'order_status', order_status FROM purchase_order_repair
    UNION ALL SELECT 'supplier_id', supplier_id FROM purchase_order_repair
) listed (distribution, value)
WHERE value IS NOT NULL
GROUP BY distribution, value
QUALIFY distribution <> 'supplier_id' OR position <= 10
