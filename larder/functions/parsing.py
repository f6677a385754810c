"""Parse raw feed strings into typed values. Malformed values become null instead of raising.

Spark's built-in casts are too lenient for this: they accept ``2026-04`` as a date, ``7d`` as a
double and any Unicode digits as a decimal. Every cast is therefore guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.schema import BIGINT, DATE, DOUBLE, INT, TEXT

# Strings that source systems use to represent missing values.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_DATE_PATTERN = r"\A *+(?!0000)\d\d\d\d-\d\d-\d\d *+\z"
_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"

# Fast path: nearly all numbers have one of these formats, which match in a third of the time.
_PLAIN_INTEGER_PATTERN = r"\A\d++\z"
_PLAIN_DECIMAL_PATTERN = r"\A[\d.]++\z"

# Matches a zero mantissa with any exponent, or an exponent so negative that casting takes minutes.
_ZERO_OR_UNDERFLOW_PATTERN = r"\A[^1-9]*[eE]|[eE]-0*+\d{5}"


def build_parse_sql(expr: str, data_type: str) -> str:
    """Build SQL that parses the string expression ``expr`` as ``data_type``.

    Numbers may have a sign, an exponent and surrounding spaces, and are rounded half away from zero
    to the type. Dates must be valid ``yyyy-MM-dd``. Strings other than null markers are unchanged.
    """
    if data_type == TEXT:
        markers = ", ".join(f"'{marker}'" for marker in NULL_MARKERS)
        return f"CASE WHEN {expr} NOT IN ({markers}) THEN {expr} END"
    cast = f"try_cast({expr} AS {data_type})"
    if data_type == DATE:
        return f"CASE WHEN {expr} RLIKE r'{_DATE_PATTERN}' THEN {cast} END"
    if data_type == DOUBLE:
        is_finite = f"abs({cast}) < double('inf')"
        return f"CASE WHEN {expr} RLIKE r'{_NUMBER_PATTERN}' AND {is_finite} THEN {cast} END"
    if data_type in (INT, BIGINT):
        fast_pattern = _PLAIN_INTEGER_PATTERN
        rounded = f"try_cast(try_cast({expr} AS decimal(19,0)) AS {data_type})"
    else:
        fast_pattern = _PLAIN_DECIMAL_PATTERN
        rounded = cast
    return (
        f"CASE WHEN {expr} RLIKE r'{fast_pattern}' THEN {cast}"
        f" WHEN {expr} RLIKE r'{_NUMBER_PATTERN}'"
        f" THEN if({expr} RLIKE r'{_ZERO_OR_UNDERFLOW_PATTERN}', cast(0 AS {data_type}), {rounded}) END"
    )


def parse_column(col_name: str, data_type: str) -> Column:
    """Parse the string column ``col_name`` as ``data_type``. See ``build_parse_sql`` for rules."""
    return F.expr(build_parse_sql(col_name, data_type))
