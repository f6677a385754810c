"""Suppliers, purchase orders and the reorder policy."""

from larder.plans.purchasing.backtest import reorder_policy_backtest
from larder.plans.purchasing.orders import (
    expected_receipts,
    order_delivery_match,
    purchase_order_repair,
    purchase_order_summary,
)
from larder.plans.purchasing.reorder import reorder_plan, reorder_plan_trailing
from larder.plans.purchasing.scorecard import supplier_scorecard, supplier_tier_audit
from larder.plans.purchasing.suppliers import (
    supplier_choice,
    supplier_tiering,
    weighted_supplier_draw,
)

__all__ = [
    "expected_receipts",
    "order_delivery_match",
    "purchase_order_repair",
    "purchase_order_summary",
    "reorder_plan",
    "reorder_plan_trailing",
    "reorder_policy_backtest",
    "supplier_choice",
    "supplier_scorecard",
    "supplier_tier_audit",
    "supplier_tiering",
    "weighted_supplier_draw",
]
