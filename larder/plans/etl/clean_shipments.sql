-- The shipment fact. The rate is cut off after seven places and then rounded to six.
-- uses: first_shipments
SELECT *,
       try_cast(CASE WHEN quantity_shipped > 0
                     THEN (damage_units::hugeint * 10000000 // quantity_shipped) * 0.0000001
                     ELSE 0 END AS decimal(12,6)) AS damage_rate,
       CASE WHEN on_time_flag = 0 THEN 1 ELSE 0 END AS late_shipment_flag
FROM first_shipments
