"""Conditional expressions, constant lookups and deterministic random values."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, when, xxhash64

from larder.functions import ColumnOrName, as_column


def case_when(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` pair, or ``default``."""
    first_case, *remaining_cases = cases
    expr = when(*first_case)
    for condition, value in remaining_cases:
        expr = expr.when(condition, value)
    return expr.otherwise(default)


def map_lookup(
    key: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up ``key`` in ``mapping``, returning ``default`` for missing or null keys."""
    key = as_column(key)
    return case_when(
        ((key == map_key, value) for map_key, value in mapping.items()), default
    )


def seeded_random_long(seed: int, salt: str, *key_cols: ColumnOrName) -> Column:
    """Return a pseudorandom bigint determined only by the seed, salt and key columns.

    Unlike ``rand``, the result is stable across row ordering, partitioning and task retries.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *key_cols)


def seeded_random_below(
    bound: ColumnOrName, seed: int, salt: str, *key_cols: ColumnOrName
) -> Column:
    """Return a deterministic, uniformly distributed integer in ``[0, bound)``."""
    return pmod(seeded_random_long(seed, salt, *key_cols), bound)
