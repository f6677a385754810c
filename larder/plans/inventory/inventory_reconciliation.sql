-- Stock records that break each identity.
-- uses: clean_inventory
SELECT "check", rows_checked, violations FROM (
    SELECT count(*) AS rows_checked,
           count(*) FILTER (closing_stock < 0) AS negative_closing,
           count(*) FILTER (sold_units > demand_units) AS sold_over_demand,
           count(*) FILTER (received_units < 0) AS negative_receipts,
           count(*) FILTER ((closing_stock = if(balance < 0, 0, balance)) IS NOT TRUE)
               AS closing_mismatch,
           count(*) FILTER ((stockout_units = if(unmet < 0, 0, unmet)) IS NOT TRUE)
               AS stockout_mismatch
    FROM (
        SELECT *,
               opening_stock::hugeint + received_units - sold_units - damaged_units - expired_units
                   AS balance,
               demand_units::hugeint - sold_units AS unmet
        FROM clean_inventory
    )
) UNPIVOT (violations FOR "check" IN (COLUMNS(* EXCLUDE (rows_checked))))
