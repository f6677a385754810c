"""Stock lot receipts, depletion, aging and expiry risk."""

from larder.plans.lots.aging import aging_summary, inventory_aging
from larder.plans.lots.depletion import dated_lot_depletion
from larder.plans.lots.picking import fefo_pick_list
from larder.plans.lots.receipts import receipt_lots
from larder.plans.lots.waste import expiry_waste_projection

__all__ = [
    "aging_summary",
    "dated_lot_depletion",
    "expiry_waste_projection",
    "fefo_pick_list",
    "inventory_aging",
    "receipt_lots",
]
