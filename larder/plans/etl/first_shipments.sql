-- The earliest typed line of each shipment.
-- uses: typed_fact_shipments
SELECT * FROM typed_fact_shipments
QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY line_no) = 1
