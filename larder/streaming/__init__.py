"""Streaming jobs that incrementally update tables as feed files arrive.

Records may be late, duplicated or out of order, so every job merges them with an order-independent
aggregation and writes only the rows that a micro-batch changed. The result is the same regardless
of batch boundaries and restarts.
"""

from larder.streaming.arrivals import Arrivals
from larder.streaming.orders import track_order_deliveries, upsert_orders
from larder.streaming.stock import track_stock_positions

__all__ = [
    "Arrivals",
    "track_order_deliveries",
    "track_stock_positions",
    "upsert_orders",
]
