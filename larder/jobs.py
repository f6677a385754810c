"""Registry of all jobs and reports, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from larder import streaming
from larder.plans import (
    catalog,
    economy,
    etl,
    inventory,
    logistics,
    lots,
    models,
    optimization,
    overview,
    purchasing,
    refresh,
    sales,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    etl,
    refresh,
    catalog,
    economy,
    sales,
    inventory,
    lots,
    purchasing,
    logistics,
    overview,
    models,
    optimization,
)

JOBS: dict[str, Job] = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}

STREAMS: dict[str, Job] = {
    "live_sales": streaming.load_sales,
    "live_daily_revenue": streaming.track_daily_revenue,
    "live_till_findings": streaming.monitor_tills,
    "live_stock_positions": streaming.track_stock_positions,
    "live_purchase_orders": streaming.upsert_orders,
    "live_order_deliveries": streaming.track_order_deliveries,
}
