-- The earliest typed line of each stock record.
-- uses: typed_fact_inventory
SELECT * FROM typed_fact_inventory
QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY line_no) = 1
