-- Shipment lines, repeats included, that break each rule. Fill rates are compared in millionths.
-- uses: typed_fact_shipments
SELECT "check", violations,
       violations > 0
           AND "check" IN ('duplicate_id', 'shipped_over_ordered', 'delivered_over_shipped')
           AS blocking
FROM (
    SELECT count(*) - count(DISTINCT [shipment_id]) AS duplicate_id,
           count(*) FILTER (quantity_shipped > ordered_quantity) AS shipped_over_ordered,
           count(*) FILTER (quantity_delivered > quantity_shipped) AS delivered_over_shipped,
           count(*) FILTER (damage_units > quantity_shipped) AS damage_over_shipped,
           count(*) FILTER (actual_delivery_date < shipment_date) AS delivery_before_shipment,
           count(*) FILTER (fill_rate IS NOT NULL AND if(
               ordered_quantity = 0,
               quantity_delivered <> 0,
               1000000::hugeint * quantity_delivered * sign(ordered_quantity)
                   NOT BETWEEN (claimed - 10000) * ordered AND (claimed + 10000) * ordered
           )) AS fill_rate_mismatch,
           count(*) FILTER (otif_flag IS NULL OR otif_flag <> coalesce(
               actual_delivery_date <= expected_delivery_date
                   AND quantity_delivered >= ordered_quantity, false
           )::int) AS otif_mismatch
    FROM (
        SELECT *, abs(ordered_quantity::hugeint) AS ordered,
               (fill_rate::decimal(30,6) * 1000000)::hugeint AS claimed
        FROM typed_fact_shipments
    )
) UNPIVOT (violations FOR "check" IN (COLUMNS(*)))
