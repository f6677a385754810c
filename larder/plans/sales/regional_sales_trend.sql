-- Monthly sales per region, against one and twelve months earlier.
-- uses: clean_sales
WITH monthly AS (
    SELECT region, date_trunc('month', date)::date AS month,
           coalesce(sum(revenue), 0) AS revenue,
           coalesce(sum(quantity_sold), 0)::bigint AS units_sold,
           count(DISTINCT store_id) AS stores
    FROM clean_sales JOIN dim_store USING (store_id)
    WHERE date IS NOT NULL
    GROUP BY 1, 2
)
SELECT present.*,
       present.revenue::double / last_month.revenue::double AS vs_previous_month,
       present.revenue::double / last_year.revenue::double AS vs_previous_year
FROM monthly present
LEFT JOIN monthly last_month ON last_month.region IS NOT DISTINCT FROM present.region
     AND last_month.month + INTERVAL 1 MONTH = present.month AND last_month.revenue > 0
LEFT JOIN monthly last_year ON last_year.region IS NOT DISTINCT FROM present.region
     AND last_year.month + INTERVAL 12 MONTH = present.month AND last_year.revenue > 0
