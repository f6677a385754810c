-- Rank, cumulative share and ABC class of each product within its category.
-- uses: clean_sales
WITH earners AS (
    SELECT product_id, category, sum(revenue) AS revenue,
           sum(revenue) - coalesce(sum(quantity_sold), 0) * unit_cost AS margin
    FROM clean_sales JOIN dim_product USING (product_id)
    GROUP BY product_id, category, unit_cost
    HAVING sum(revenue) > 0
), ranked AS (
    SELECT *,
           rank() OVER richest_first AS revenue_rank,
           sum(revenue) OVER richest_first AS so_far,
           so_far - sum(revenue) OVER (PARTITION BY category, revenue) AS ahead,
           sum(revenue) OVER (PARTITION BY category) AS whole
    FROM earners
    WINDOW richest_first AS (PARTITION BY category ORDER BY revenue DESC)
)
SELECT product_id, category, revenue, margin, revenue_rank,
       so_far::double / whole::double AS cumulative_share,
       CASE WHEN ahead < 0.80 * whole THEN 'A' WHEN ahead < 0.95 * whole THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked
