"""Target stock levels per warehouse and cost-effective transfers between warehouses."""

from larder.plans.optimization.rebalancing import (
    inventory_optimization,
    stock_transfers,
)

__all__ = ["inventory_optimization", "stock_transfers"]
