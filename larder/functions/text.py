"""Normalize and parse free text in product catalogs, and format identifiers."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    lit,
    lpad,
    nullif,
    octet_length,
    regexp_replace,
    regexp_substr,
    translate,
    trim,
    when,
)

from larder.functions import ColumnOrName, as_column
from larder.functions.choices import case_when
from larder.rules import CATEGORY_KEYWORDS, PACK_UNITS, UNMAPPED_CATEGORY
from larder.schema import PRICE, TEXT

_WORD_CHARACTER = r"[\p{L}\p{N}_]"
_PACK_NUMBER = r"[0-9]+(?:[.,][0-9]+)?"


def normalize_whitespace(text: ColumnOrName) -> Column:
    """Collapse runs of Unicode whitespace to one space and trim, returning null if blank."""
    return nullif(trim(regexp_replace(text, r"(?U)\s+", " ")), lit(""))


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace, returning null if blank."""
    return regexp_substr(text, lit(r"(?Us)\S(?:.*\S)?"))


def contains_word(text: ColumnOrName, *words: str) -> Column:
    """Check whether any of ``words`` occurs with no adjacent letter, digit or underscore."""
    pattern = "|".join(rf"\Q{word}\E" for word in words)
    return as_column(text).rlike(
        f"(?<!{_WORD_CHARACTER})(?:{pattern})(?!{_WORD_CHARACTER})"
    )


def extract_category_keyword(text: ColumnOrName) -> Column:
    """Return the first category keyword that is a substring of the normalized, lowercase text."""
    text = as_column(text)
    keywords = chain.from_iterable(CATEGORY_KEYWORDS.values())
    return case_when((text.contains(keyword), keyword) for keyword in keywords)


def keyword_to_category(keyword: ColumnOrName) -> Column:
    """Map a keyword to its business category."""
    keyword = as_column(keyword)
    cases = (
        (keyword.isin(*keywords), name) for name, keywords in CATEGORY_KEYWORDS.items()
    )
    return case_when(cases, UNMAPPED_CATEGORY)


def categorize_by_whole_word(text: ColumnOrName) -> Column:
    """Return the first category with a whole-word keyword match in normalized, lowercase text."""
    cases = (
        (contains_word(text, *keywords), name)
        for name, keywords in CATEGORY_KEYWORDS.items()
    )
    return case_when(cases, UNMAPPED_CATEGORY)


def extract_pack_size(quantity: ColumnOrName) -> Column:
    """Extract the first number from a quantity like ``6 x 325 ml``, accepting a decimal comma."""
    number = regexp_substr(quantity, lit(_PACK_NUMBER))
    return translate(number, ",", ".").try_cast(PRICE)


def extract_pack_unit(quantity: ColumnOrName) -> Column:
    """Extract the unit of measure from a normalized, lowercase quantity.

    Falls back to ``unit`` if the quantity has no number or no recognized unit.
    """
    quantity = as_column(quantity)
    cases = (
        (contains_word(quantity, alias), unit) for alias, unit in PACK_UNITS.items()
    )
    return when(quantity.rlike(_PACK_NUMBER), case_when(cases, "unit")).otherwise(
        "unit"
    )


def format_serial_id(prefix: str, number: ColumnOrName, min_digits: int) -> Column:
    """Concatenate ``prefix`` and ``number``, zero-padded to ``min_digits`` and never truncated."""
    number_str = as_column(number).cast(TEXT)
    width = greatest(octet_length(number_str), lit(min_digits))
    return concat(lit(prefix), lpad(number_str, width, "0"))
