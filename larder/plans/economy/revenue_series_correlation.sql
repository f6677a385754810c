-- Monthly category revenue against each series, zero to three months earlier.
-- uses: series_ingest, clean_sales
WITH series AS (
    SELECT series_id, date_trunc('month', date) AS month, round(avg(value), 10) AS level
    FROM series_ingest WHERE value IS NOT NULL GROUP BY 1, 2
), earned AS (
    SELECT category, date_trunc('month', date) AS month, sum(revenue)::double AS revenue
    FROM clean_sales JOIN dim_product USING (product_id)
    WHERE category IS NOT NULL AND revenue IS NOT NULL GROUP BY 1, 2
)
SELECT series_id, category, date_diff('month', series.month, earned.month)::int AS lag_months,
       count(*) AS months,
       CASE WHEN count(DISTINCT revenue) > 1 AND count(DISTINCT level) > 1
            THEN corr(revenue, level) END AS correlation
FROM series, earned
WHERE lag_months BETWEEN 0 AND 3
GROUP BY 1, 2, 3
HAVING count(*) >= 6
