-- Totals of the stock record.
-- uses: clean_inventory
SELECT *, stockout_units / greatest(demand_units, 1) AS stockout_rate FROM (
    SELECT count(*) AS records,
           coalesce(sum(demand_units), 0)::bigint AS demand_units,
           coalesce(sum(sold_units), 0)::bigint AS sold_units,
           coalesce(sum(received_units), 0)::bigint AS received_units,
           coalesce(sum(closing_stock), 0)::bigint AS closing_stock,
           coalesce(sum(stockout_units), 0)::bigint AS stockout_units,
           coalesce(sum(expired_units), 0)::bigint AS expired_units,
           coalesce(sum(damaged_units), 0)::bigint AS damaged_units
    FROM clean_inventory
)
