-- Suppliers ranked by rating and cut into tiers.
SELECT supplier_id, supplier_rating, position,
       CASE WHEN position <= floor(0.20 * suppliers) THEN 'Excellent'
            WHEN position <= floor(0.50 * suppliers) THEN 'Good'
            WHEN position <= floor(0.85 * suppliers) THEN 'Average'
            ELSE 'Poor' END AS performance_tier,
       previous_tier
FROM (
    SELECT supplier_id, supplier_rating, performance_tier AS previous_tier,
           row_number() OVER (ORDER BY supplier_rating DESC NULLS LAST, supplier_id) AS position,
           count(*) OVER () AS suppliers
    FROM dim_supplier
)
