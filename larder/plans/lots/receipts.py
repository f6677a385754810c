"""Build stock lots from delivered shipments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.functions.dates import try_add_days
from larder.functions.text import format_serial_id
from larder.operators.ordering import with_row_number
from larder.schema import LINE_NO, PAIR_KEY
from larder.sources import Dataset


def build_received_lots(shipments: DataFrame, products: DataFrame) -> DataFrame:
    """Return one lot per shipment with delivered units. Unknown products get null cost and expiry."""
    attributes = products.select("product_id", "unit_cost", "shelf_life_days")
    return (
        shipments.filter("quantity_delivered > 0")
        .join(attributes, "product_id", "left")
        .select(
            LINE_NO,
            "shipment_id",
            "po_id",
            *PAIR_KEY,
            col("actual_delivery_date").alias("receipt_date"),
            try_add_days("actual_delivery_date", col("shelf_life_days")).alias(
                "expiry_date"
            ),
            col("quantity_delivered").alias("received_units"),
            "unit_cost",
            "shelf_life_days",
        )
    )


def assign_lot_ids(lots: DataFrame) -> DataFrame:
    """Prepend a ``lot_id`` column, numbered consecutively in shipment feed order."""
    numbered = with_row_number(lots, [LINE_NO], "lot_no")
    return numbered.select(
        format_serial_id("LOT", "lot_no", 9).alias("lot_id"), *lots.columns
    )


def receipt_lots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each delivery to a stock lot with an ID, cost and expiry date."""
    data = Dataset(spark, data_dir)
    return assign_lot_ids(build_received_lots(data.shipments, data.products))
