"""Data quality checks for invalid quantities, dates and carrier-reported metrics in shipments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larder.errors import DataQualityError
from larder.operators.checks import KeyRule, Nulls, RowRule, check_keys, check_rows
from larder.schema import SHIPMENTS
from larder.sources import Dataset

UNIQUE_ID_RULE = KeyRule("duplicate_id", SHIPMENTS.name, SHIPMENTS.key, Nulls.MATCH)

BLOCKING_RULES = (
    RowRule("shipped_over_ordered", "quantity_shipped > ordered_quantity"),
    RowRule("delivered_over_shipped", "quantity_delivered > quantity_shipped"),
)

ADVISORY_RULES = (
    RowRule("damage_over_shipped", "damage_units > quantity_shipped"),
    RowRule("delivery_before_shipment", "actual_delivery_date < shipment_date"),
    # Both sides are multiplied by the ordered quantity to avoid rounding and division by zero.
    RowRule(
        "fill_rate_mismatch",
        "abs(quantity_delivered - fill_rate * ordered_quantity) > abs(0.01 * ordered_quantity)",
    ),
    RowRule(
        "otif_mismatch",
        "otif_flag IS DISTINCT FROM if(actual_delivery_date <= expected_delivery_date"
        " AND quantity_delivered >= ordered_quantity, 1, 0)",
    ),
)


def _count_violations(shipments: DataFrame, rules: tuple[RowRule, ...]) -> DataFrame:
    return check_keys({SHIPMENTS.name: shipments}, [UNIQUE_ID_RULE]).union(
        check_rows(shipments, rules)
    )


def check_shipment_rules(shipments: DataFrame) -> DataFrame:
    """Return the ``violations`` count per rule, with ``blocking`` set if they would fail a load."""
    is_blocking_rule = col("check").isin(
        [rule.check for rule in (UNIQUE_ID_RULE, *BLOCKING_RULES)]
    )
    return _count_violations(shipments, BLOCKING_RULES + ADVISORY_RULES).select(
        "check",
        "violations",
        (is_blocking_rule & (col("violations") > 0)).alias("blocking"),
    )


def validate_shipments(shipments: DataFrame) -> None:
    """Raise ``DataQualityError`` if ``shipments`` is empty or violates a blocking rule."""
    counts = _count_violations(shipments, BLOCKING_RULES).collect()
    if not counts[0].rows_checked:
        raise DataQualityError("there are no shipments to load")
    if blocking := {row.check: row.violations for row in counts if row.violations}:
        raise DataQualityError(f"shipments have blocking findings: {blocking}")


def shipment_validation(
    spark: SparkSession, data_dir: str, gate: bool = False
) -> DataFrame:
    """Count invalid quantities, dates and metrics in the carrier feed, including duplicate rows.

    If ``gate`` is set, raise on an empty feed or a blocking violation instead of only reporting it.
    """
    shipments = Dataset(spark, data_dir).typed(SHIPMENTS)
    if gate:
        validate_shipments(shipments)
    return check_shipment_rules(shipments)
