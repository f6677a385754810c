-- The lane between every supplier and every warehouse.
SELECT supplier_id, warehouse_id,
       CASE WHEN supplier_region = region THEN 'Local'
            WHEN supplier_region = 'West' AND region IN ('North', 'South', 'East')
              OR supplier_region = 'North' AND region IN ('West', 'South')
              OR supplier_region IN ('South', 'East') AND region IN ('West', 'North')
            THEN 'Regional' ELSE 'National' END AS shipping_region
FROM dim_supplier, dim_warehouse
