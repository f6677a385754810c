-- The aging fact.
-- uses: first_lot_counts
SELECT * REPLACE (try_cast(remaining_units * unit_cost AS decimal(18,2)) AS inventory_value),
       CASE WHEN expiry_risk IN ('CRITICAL', 'HIGH', 'EXPIRED') THEN 1 ELSE 0 END
           AS expiry_risk_flag
FROM first_lot_counts
