"""Freight lane classification and cost calculation."""

from pyspark.sql import Column

from larder.functions import ColumnOrName, as_column
from larder.functions.choices import case_when, map_lookup
from larder.rules import FREIGHT_BASE_FEE, FREIGHT_PER_UNIT, REGIONAL_LANES
from larder.schema import TOTAL


def classify_lane(origin: ColumnOrName, destination: ColumnOrName) -> Column:
    """Classify the lane between two regions as Local, Regional or National (default if unknown)."""
    origin, destination = as_column(origin), as_column(destination)
    regional_cases = (
        ((origin == region) & destination.isin(*destinations), "Regional")
        for region, destinations in REGIONAL_LANES.items()
    )
    return case_when([(origin == destination, "Local"), *regional_cases], "National")


def freight_cost(units: ColumnOrName, lane_name: ColumnOrName) -> Column:
    """Compute the shipment cost as the base fee plus ``units`` times the lane's per-unit rate."""
    return (
        FREIGHT_BASE_FEE + as_column(units) * map_lookup(lane_name, FREIGHT_PER_UNIT)
    ).cast(TOTAL)
