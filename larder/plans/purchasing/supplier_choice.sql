-- The best-rated candidate of each warehouse.
-- uses: supplier_candidates
SELECT warehouse_id, supplier_id, performance_tier,
       CASE performance_tier WHEN 'Excellent' THEN 5 WHEN 'Good' THEN 8 WHEN 'Poor' THEN 16
                             ELSE 11 END AS lead_time_days,
       same_region,
       count(*) OVER (PARTITION BY warehouse_id) AS candidates
FROM supplier_candidates
QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY rating DESC, supplier_id) = 1
