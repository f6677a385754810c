"""Clean a raw feed into its fact table: type parsing, deduplication and derived metrics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from larder.functions.numbers import flag, rounded_ratio
from larder.operators.frames import first_row_per_key, parse_columns
from larder.rules import AT_RISK
from larder.schema import INVENTORY, LINE_NO, LOT_COUNTS, SALES, SHIPMENTS, Feed


def parse_feed(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's columns to their declared types, keeping all rows including duplicates."""
    return parse_columns(raw_df, feed.columns)


def deduplicate_feed(
    raw_df: DataFrame, feed: Feed, filters: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse the feed and keep the first row per key by line number.

    Deduplication is skipped if the key column is missing. ``filters`` maps columns to comparisons
    such as ``"> 0"``; rows that fail any of them are dropped before deduplication. Rows are parsed
    before the sort and shuffle because numbers and dates take at least twice the space as strings.
    """
    df = parse_feed(raw_df, feed)
    for name, comparison in (filters or {}).items():
        df = df.filter(f"{name} {comparison}")
    if feed.key in raw_df.columns:
        df = first_row_per_key(df, [feed.key], LINE_NO)
    return df


def _rate(numerator: str, denominator: str) -> Column:
    return when(
        col(denominator) > 0, rounded_ratio(numerator, denominator, 12, 6)
    ).otherwise(0)


def _sales_metrics() -> dict[str, Column]:
    return {
        "revenue": col("sales_amount"),
        "gross_sales": col("quantity_sold") * col("unit_price"),
    }


def _inventory_metrics() -> dict[str, Column]:
    # The inventory feed has no cost column, so each unit is valued at 1.
    return {
        "inventory_value": col("closing_stock"),
        "stockout_rate": _rate("stockout_units", "demand_units"),
    }


def _shipment_metrics() -> dict[str, Column]:
    return {
        "damage_rate": _rate("damage_units", "quantity_shipped"),
        "late_shipment_flag": flag(col("on_time_flag") == 0),
    }


def _lot_count_metrics() -> dict[str, Column]:
    return {
        "inventory_value": col("remaining_units") * col("unit_cost"),
        "expiry_risk_flag": flag(col("expiry_risk").isin(*AT_RISK)),
    }


_METRICS = {
    SALES: _sales_metrics,
    INVENTORY: _inventory_metrics,
    SHIPMENTS: _shipment_metrics,
    LOT_COUNTS: _lot_count_metrics,
}


def derive_metrics(typed: DataFrame, feed: Feed) -> DataFrame:
    """Add the feed's metric columns to its parsed rows. A metric that overflows its type is null."""
    if not feed.metrics:
        return typed
    metric_exprs = _METRICS[feed]()
    return typed.withColumns(
        {
            name: metric_exprs[name].try_cast(data_type)
            for name, data_type in feed.metrics.items()
        }
    )


def clean_feed(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Build the feed's fact table, dropping only duplicates, not negative values or unknown ids."""
    return derive_metrics(deduplicate_feed(raw_df, feed), feed)
