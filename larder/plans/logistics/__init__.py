"""Shipment planning, delivery performance and freight costs."""

from larder.plans.logistics.dispatch import order_dispatch, store_warehouse_assignment
from larder.plans.logistics.performance import (
    freight_costs,
    shipment_performance,
    shipment_summary,
)
from larder.plans.logistics.validation import shipment_validation

__all__ = [
    "freight_costs",
    "order_dispatch",
    "shipment_performance",
    "shipment_summary",
    "shipment_validation",
    "store_warehouse_assignment",
]
