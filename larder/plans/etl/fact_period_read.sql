-- Rows, first and last day, and units of four periods of each cleaned fact.
-- uses: date_dimension, clean_sales, clean_inventory, clean_purchase_orders
-- uses: clean_shipments, clean_aging
WITH facts (table_name, day, units) AS (
    SELECT 'fact_sales', calendar.date, quantity_sold
    FROM clean_sales LEFT JOIN date_dimension calendar USING (date_id)
    UNION ALL
    SELECT 'fact_inventory', calendar.date, sold_units
    FROM clean_inventory LEFT JOIN date_dimension calendar USING (date_id)
    UNION ALL
    SELECT 'fact_purchase_orders', calendar.date, ordered_quantity
    FROM clean_purchase_orders LEFT JOIN date_dimension calendar USING (date_id)
    UNION ALL
    SELECT 'fact_shipments', actual_delivery_date, quantity_delivered FROM clean_shipments
    UNION ALL
    SELECT 'fact_inventory_aging', expiry_date, remaining_units FROM clean_aging
), wanted AS (
    SELECT *, unnest(['fact_sales', 'fact_inventory', 'fact_purchase_orders', 'fact_shipments',
                      'fact_inventory_aging']) AS table_name
    FROM (VALUES ('all', NULL, NULL),
                 ('quarter', DATE '2026-04-01', DATE '2026-06-30'),
                 ('year_turn', DATE '2025-12-20', DATE '2026-01-10'),
                 ('since', DATE '2026-10-15', DATE 'infinity')) periods (period, since, until)
)
SELECT wanted.table_name, period, count(facts.table_name) AS row_count, min(day) AS first_day,
       max(day) AS last_day, coalesce(sum(units), 0)::bigint AS units
FROM wanted
LEFT JOIN facts
       ON facts.table_name = wanted.table_name AND (period = 'all' OR day BETWEEN since AND until)
GROUP BY ALL
