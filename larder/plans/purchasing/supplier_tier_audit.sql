-- Each supplier's delivery record against the standards of the tiers.
-- uses: shipment_performance
SELECT supplier_id,
       count(*) AS shipments,
       sum(quantity_shipped) / sum(ordered_quantity) AS shipped_rate,
       sum(damage_units) / nullif(sum(quantity_shipped), 0) AS damage_rate,
       avg(late_shipment_flag) AS late_rate,
       performance_tier,
       CASE WHEN shipped_rate >= 0.98 AND damage_rate <= 0.005 AND late_rate <= 0.04
            THEN 'Excellent'
            WHEN shipped_rate >= 0.95 AND damage_rate <= 0.010 AND late_rate <= 0.08 THEN 'Good'
            WHEN shipped_rate >= 0.91 AND damage_rate <= 0.020 AND late_rate <= 0.15 THEN 'Average'
            WHEN shipped_rate >= 0.85 AND damage_rate <= 0.035 AND late_rate <= 0.25 THEN 'Poor'
            ELSE 'Below Poor'
       END AS earned_tier
FROM (SELECT * EXCLUDE (damage_rate) FROM shipment_performance)
JOIN dim_supplier USING (supplier_id)
GROUP BY supplier_id, performance_tier
