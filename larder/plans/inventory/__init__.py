"""Warehouse inventory: the daily ledger, health metrics and stockout analysis."""

from larder.plans.inventory.demand import demand_patterns, stock_feed_reconciliation
from larder.plans.inventory.health import (
    inventory_turnover,
    overstock_detection,
    warehouse_utilization,
)
from larder.plans.inventory.ledger import inventory_ledger, warehouse_daily_flows
from larder.plans.inventory.records import (
    inventory_reconciliation,
    inventory_summary,
    stock_continuity_audit,
)
from larder.plans.inventory.stockouts import (
    late_delivery_stockouts,
    stockout_episodes,
    stockout_hotspots,
)

__all__ = [
    "demand_patterns",
    "inventory_ledger",
    "inventory_reconciliation",
    "inventory_summary",
    "inventory_turnover",
    "late_delivery_stockouts",
    "overstock_detection",
    "stock_continuity_audit",
    "stock_feed_reconciliation",
    "stockout_episodes",
    "stockout_hotspots",
    "warehouse_daily_flows",
    "warehouse_utilization",
]
