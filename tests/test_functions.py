"""Test column functions against plain Python reference results."""

import re
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col, lit, struct

from larder.functions.dates import try_add_days
from larder.functions.freight import classify_lane, freight_cost
from larder.functions.numbers import rounded_ratio
from larder.functions.parsing import NULL_MARKERS, parse_column
from larder.functions.text import (
    extract_category_keyword,
    extract_pack_size,
    extract_pack_unit,
    format_serial_id,
    strip,
    normalize_whitespace,
    categorize_by_whole_word,
)
from larder.plans.etl.calendar import build_date_dimension
from larder.runtime import temporary_settings
from tests.awkward import DIRTY_NUMBERS
from tests.support import collect_rows


def evaluate_expression(spark, expression, values, schema="a string"):
    rows = [value if isinstance(value, tuple) else (value,) for value in values]
    return (
        spark.createDataFrame(rows, schema)
        .select(expression)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def parse_bounded_number(text, scale, min_value, max_value):
    if not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *", text):
        return None
    value = Decimal(text.strip())
    if value and value.adjusted() > 30:
        return None
    with localcontext(prec=60):
        value = value.quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
    return value if min_value <= value <= max_value else None


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "data_type, scale, lowest, highest",
    [
        ("int", 0, -(2**31), 2**31 - 1),
        ("bigint", 0, -(2**63), 2**63 - 1),
        ("decimal(12,2)", 2, Decimal("-9999999999.99"), Decimal("9999999999.99")),
    ],
)
def test_numbers_are_parsed_strictly(spark, ansi, data_type, scale, lowest, highest):
    rng = Random(3)
    texts = [
        "".join(rng.choices("0014559..eE+- ", k=rng.randint(0, 7))) for _ in range(4000)
    ]
    texts += [
        *DIRTY_NUMBERS,
        "0e400",
        "1e-999999999",
        "0" * 50 + "12",
        "9999999999.995",
    ]
    texts += [
        f"{limit}{suffix}"
        for limit in (lowest, highest)
        for suffix in ("", ".4", ".5", "0")
    ]
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = evaluate_expression(spark, parse_column("a", data_type), texts)
    expected = [parse_bounded_number(text, scale, lowest, highest) for text in texts]
    assert dict(zip(texts, actual)) == dict(zip(texts, expected))


def test_only_valid_iso_dates_are_parsed(spark):
    valid_dates = ["2024-02-29", "  2026-04-05 ", "0001-01-01", "9999-12-31"]
    invalid_dates = ["2025-02-29", "2026-04", "2026-4-5", "0000-01-01", None]
    invalid_dates += ["2026-04-05T00", "2026-04-05\n"]
    expected = [date.fromisoformat(text.strip()) for text in valid_dates] + [
        None
    ] * len(invalid_dates)
    assert (
        evaluate_expression(
            spark, parse_column("a", "date"), valid_dates + invalid_dates
        )
        == expected
    )


def test_only_exact_null_markers_are_parsed_as_null(spark):
    non_markers = [" ", " NA", "na", "NONE", "0"]
    actual = evaluate_expression(
        spark, parse_column("a", "string"), [*non_markers, *NULL_MARKERS]
    )
    assert actual == non_markers + [None] * len(NULL_MARKERS)


def test_ratios_avoid_double_rounding(spark):
    rng = Random(5)
    operands = [
        (1, 2_000_000),
        (-1, 2_000_000),
        (10**6, 1),
        (2**63 - 1, 1),
        (-(2**63), 2**63 - 1),
    ]
    operands += [(4 * 10**12, 8 * 10**18 + offset) for offset in (-1, 0, 1)]
    for digits in range(1, 19):
        operands += [
            (rng.randint(-(10**digits), 10**digits), rng.randint(1, 10**digits))
        ] * 2

    def compute_expected_ratio(dividend, divisor):
        millionths = int(abs(Fraction(dividend, divisor)) * 10**6 + Fraction(1, 2))
        return (
            Decimal(millionths).copy_sign(dividend) / 10**6
            if millionths < 10**12
            else None
        )

    actual = evaluate_expression(
        spark, rounded_ratio("a", "b", 12, 6), operands, "a bigint, b bigint"
    )
    assert actual == [compute_expected_ratio(*pair) for pair in operands]


def test_unicode_whitespace_is_normalized_or_stripped(spark):
    texts = ["\u00a0Green \t\r\n tea\u3000", "\u2003 ", "x", None]
    assert evaluate_expression(spark, normalize_whitespace("a"), texts) == [
        "Green tea",
        None,
        "x",
        None,
    ]
    assert evaluate_expression(spark, strip("a"), texts) == [
        "Green \t\r\n tea",
        None,
        "x",
        None,
    ]


def test_first_listed_keyword_takes_precedence_regardless_of_position(spark):
    texts = [
        "steak sauces",
        "soap, " + "x" * 100_000 + " coffee",
        "teaé",
        "groceries",
        None,
    ]
    substring_matches = evaluate_expression(spark, extract_category_keyword("a"), texts)
    whole_word_categories = evaluate_expression(
        spark, categorize_by_whole_word("a"), texts
    )
    assert substring_matches == ["tea", "coffee", "tea", None, None]
    assert whole_word_categories == [
        "Packaged Foods",
        "Food & Beverages",
        "Unmapped",
        "Unmapped",
        "Unmapped",
    ]


def test_extracts_pack_size_and_unit(spark):
    expected = {
        "450g": (450, "unit"),
        "6 x 325 ml": (6, "ml"),
        "1,5 kg": (Decimal("1.5"), "kg"),
        "85 g (0,085 kg)": (85, "kg"),
        "-2.675 l": (Decimal("2.68"), "L"),
        "99999999999 mg": (None, "mg"),
        "kg": (None, "unit"),
        None: (None, "unit"),
    }
    actual = evaluate_expression(
        spark, struct(extract_pack_size("a"), extract_pack_unit("a")), list(expected)
    )
    assert [tuple(row.values()) for row in actual] == list(expected.values())


def test_serial_ids_are_padded_without_truncation(spark):
    actual = evaluate_expression(
        spark, format_serial_id("PO", "a", 8), [7, 1234567890], "a bigint"
    )
    assert actual == ["PO00000007", "PO1234567890"]


def test_try_add_days_returns_null_when_out_of_range(spark):
    shifted_date = try_add_days(lit("9999-12-30").cast("date"), col("a"))
    actual = evaluate_expression(
        spark, shifted_date, [1, 2, 2**31 - 1, -(2**31)], "a int"
    )
    assert actual == [date.max, None, None, None]


def test_weeks_start_on_monday_and_are_numbered_within_calendar_year(spark):
    days = collect_rows(
        build_date_dimension(spark, date(2020, 1, 1), date(2030, 12, 31))
    )
    assert len(days) == 4018
    for row in days:
        january_fourth = date(row["year"], 1, 4)
        week_one_start = january_fourth - timedelta(january_fourth.weekday())
        assert row["week"] == (row["date"] - week_one_start).days // 7 + 1


def test_lanes_depend_on_direction(spark):
    routes = [
        ("East", "North"),
        ("North", "East"),
        ("Mid", "Mid"),
        ("west", "West"),
        (None, None),
    ]
    actual = evaluate_expression(
        spark,
        freight_cost(lit(10), classify_lane("a", "b")),
        routes,
        "a string, b string",
    )
    assert actual == [525, 540, 515, 540, 540]
