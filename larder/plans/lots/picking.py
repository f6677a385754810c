"""First-expired, first-out (FEFO) pick lists built from warehouse lot counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, datediff, expr, lit

from larder.operators.frames import collect_date_literal
from larder.operators.ordering import with_running_totals
from larder.schema import LINE_NO, LOT_COUNTS, PAIR_KEY
from larder.sources import Dataset

_PICK_LIST_COLUMNS = [LINE_NO, "lot_id", *PAIR_KEY, "expiry_date", "remaining_units"]


def rank_lots_for_picking(lot_counts: DataFrame) -> DataFrame:
    """Rank unexpired lots per product and warehouse by FEFO (``pick_rank``) and FIFO order.

    Expiry is evaluated as of the latest ``analysis_date``. ``units_ahead`` is the number of units
    that must be picked before the lot.
    """
    analysis_date = collect_date_literal(lot_counts, F.max("analysis_date"))
    pickable = (
        lot_counts.filter("product_id IS NOT NULL AND warehouse_id IS NOT NULL")
        .select(
            *_PICK_LIST_COLUMNS,
            "receipt_date",
            datediff("expiry_date", analysis_date).alias("days_left")
        )
        .filter("remaining_units > 0 AND days_left > 0")
    )
    fifo_order = [asc_nulls_last("receipt_date"), LINE_NO]
    ranked = with_running_totals(
        with_running_totals(pickable, PAIR_KEY, fifo_order, {"fifo_rank": lit(1)}),
        PAIR_KEY,
        ["expiry_date", *fifo_order],
        {"pick_rank": lit(1), "units_so_far": col("remaining_units")},
    )
    units_ahead = expr("units_so_far - remaining_units AS units_ahead")
    return ranked.select(
        *_PICK_LIST_COLUMNS, "days_left", "pick_rank", "fifo_rank", units_ahead
    )


def fefo_pick_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a FEFO pick list from the lot counts, including the FIFO rank for comparison."""
    columns = [*_PICK_LIST_COLUMNS, "receipt_date", "analysis_date"]
    return rank_lots_for_picking(
        Dataset(spark, data_dir).fact(LOT_COUNTS, reread=columns)
    )
