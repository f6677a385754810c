-- Aged lots by age bucket, by expiry risk and in total.
-- uses: inventory_aging
SELECT CASE grouping(age_bucket, expiry_risk)
           WHEN 1 THEN 'age_bucket' WHEN 2 THEN 'expiry_risk' ELSE 'total' END AS dimension,
       coalesce(age_bucket, expiry_risk, 'ALL') AS level,
       count(*) AS lots,
       coalesce(sum(remaining_units), 0)::bigint AS remaining_units,
       coalesce(sum(inventory_value), 0) AS inventory_value,
       coalesce(sum(expiry_risk_value), 0) AS expiry_risk_value
FROM inventory_aging
GROUP BY GROUPING SETS ((age_bucket), (expiry_risk), ())
HAVING grouping(age_bucket) = 1 OR age_bucket IS NOT NULL
