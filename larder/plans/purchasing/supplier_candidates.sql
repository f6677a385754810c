-- Every warehouse with each supplier that it may buy from.
SELECT warehouse_id, supplier_id, performance_tier, greatest(supplier_rating, 0) AS rating,
       supplier_region = region AS same_region
FROM dim_warehouse, dim_supplier
WHERE region IS NOT NULL AND supplier_region IS NOT NULL AND supplier_rating IS NOT NULL
  AND performance_tier IS NOT NULL
QUALIFY same_region = bool_or(same_region) OVER (PARTITION BY warehouse_id)
