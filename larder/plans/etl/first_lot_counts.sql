-- The earliest typed line of each counted lot.
-- uses: typed_fact_inventory_aging
SELECT * FROM typed_fact_inventory_aging
QUALIFY row_number() OVER (PARTITION BY lot_id ORDER BY line_no) = 1
