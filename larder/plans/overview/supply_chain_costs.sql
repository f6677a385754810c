-- Each warehouse's cost by cause.
-- uses: shipment_performance, daily_stock
WITH terms (warehouse_id, cost_type, units, value) AS (
    SELECT warehouse_id, 'freight', 1, shipping_cost FROM shipment_performance
    UNION ALL SELECT warehouse_id, 'transit_damage', damage_units, unit_cost
              FROM shipment_performance JOIN dim_product USING (product_id)
    UNION ALL SELECT warehouse_id, 'storage_damage', damaged_units, unit_cost FROM daily_stock
    UNION ALL SELECT warehouse_id, 'expiry', expired_units, unit_cost FROM daily_stock
    UNION ALL SELECT warehouse_id, 'lost_margin', stockout_units, selling_price - unit_cost
              FROM daily_stock
), amounts AS (
    SELECT warehouse_id, cost_type,
           coalesce(sum(units * value) FILTER (units > 0 AND value > 0), 0) AS amount
    FROM (
        SELECT warehouse_id,
               unnest(['freight', 'transit_damage', 'storage_damage', 'expiry', 'lost_margin'])
                   AS cost_type
        FROM dim_warehouse
    )
    LEFT JOIN terms USING (warehouse_id, cost_type)
    GROUP BY 1, 2
)
SELECT *,
       amount::double / nullif(sum(amount) OVER (PARTITION BY warehouse_id), 0)::double AS share,
       rank() OVER (PARTITION BY warehouse_id ORDER BY amount DESC)::int AS cost_rank
FROM amounts
