"""FIFO lot depletion that accounts for receipt, sale and expiry dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, expr, unix_date, when

from larder.functions.numbers import clamp, non_negative
from larder.operators.frames import collect_date_literal
from larder.operators.ordering import with_running_totals
from larder.operators.stock_flow import NEVER, allocate_fifo
from larder.plans.lots.receipts import assign_lot_ids, build_received_lots
from larder.runtime import checkpoint, run_concurrently
from larder.schema import LINE_NO, PAIR_KEY
from larder.sources import Dataset


def _sales_per_pair(inventory: DataFrame) -> DataFrame:
    return (
        inventory.groupBy(*PAIR_KEY, "date")
        .agg(F.sum(non_negative("sold_units")).alias("units"))
        .groupBy(*PAIR_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(unix_date(date) AS day, units))"
                " FILTER (WHERE units > 0 AND date IS NOT NULL)) AS sales"
            ),
            F.max("date").alias("last_day"),
        )
    )


def _receipts_per_pair(lots: DataFrame) -> DataFrame:
    return (
        lots.selectExpr(
            *PAIR_KEY,
            "receipt_day AS day",
            f"nvl(unix_date(expiry_date), {NEVER}) AS expiry",
            "received_units",
        )
        .filter("expiry > day")
        .groupBy(*PAIR_KEY, "day", "expiry")
        .agg(F.sum("received_units").alias("units"))
        .groupBy(*PAIR_KEY)
        .agg(expr("sort_array(collect_list(struct(day, expiry, units))) AS receipts"))
    )


def deplete_by_date(lots: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute the sold, expired and remaining units and the sold-out date of each dated lot.

    Daily sales are allocated to the oldest received, unexpired lots; sales with no available lot
    are dropped. Lots received on the same day for a product-warehouse pair share a shelf life, so
    the daily allocation treats them as one receipt, whose allocated units are then split by lot.
    """
    receipt_key = [*PAIR_KEY, "receipt_day"]
    dated_lots = (
        lots.withColumn("receipt_day", unix_date("receipt_date"))
        .select("lot_id", LINE_NO, *receipt_key, "expiry_date", "received_units")
        .dropna(subset=receipt_key)
    )
    lots_with_totals, sales = run_concurrently(
        lots.sparkSession,
        lambda: with_running_totals(
            dated_lots, receipt_key, [LINE_NO], {"slice_end": col("received_units")}
        ),
        lambda: checkpoint(_sales_per_pair(inventory)),
    )
    histories = _receipts_per_pair(dated_lots).join(sales.drop("last_day"), PAIR_KEY)

    unclamped_sold = expr(
        "try_element_at(draws, -1).units - (slice_end - received_units)"
    )
    sold = clamp(unclamped_sold, "received_units")
    unsold = col("received_units") - sold
    has_expired = col("expiry_date") <= collect_date_literal(sales, F.max("last_day"))
    sold_out_allocation = expr("get(filter(draws, draw -> draw.units >= slice_end), 0)")
    return lots_with_totals.join(
        allocate_fifo(histories, PAIR_KEY), receipt_key, "left"
    ).select(
        "lot_id",
        *PAIR_KEY,
        "received_units",
        sold.alias("sold_units"),
        when(has_expired, unsold).otherwise(0).alias("expired_units"),
        when(has_expired, 0).otherwise(unsold).alias("remaining_units"),
        date_from_unix_date(sold_out_allocation["day"]).alias("sold_out_date"),
    )


def dated_lot_depletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deplete lots day by day, allocating sales only to received, unexpired lots."""
    data = Dataset(spark, data_dir)
    lots = assign_lot_ids(build_received_lots(data.shipments, data.products))
    return deplete_by_date(lots, data.inventory)
