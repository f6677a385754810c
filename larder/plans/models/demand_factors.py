"""Jointly estimate the demand model's six multipliers by iterative proportional fitting.

Factors are rescaled in turn so that each level's fitted units equal its actual units, which
converges to the Poisson maximum likelihood estimate. Sales are first aggregated into cells, one per
product and context, where a context is one combination of the other five factors.
"""

from dataclasses import dataclass
from functools import reduce
from math import prod

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, month

from larder.functions.choices import map_lookup
from larder.functions.dates import is_weekend
from larder.functions.numbers import flag
from larder.runtime import checkpoint
from larder.sources import Dataset, Output

CONTEXT_FACTORS = ["store_type", "region", "month", "weekend", "promotion"]
FACTORS = ["product", *CONTEXT_FACTORS]

# Convergence threshold: the maximum relative error between any level's fitted and actual units.
TOLERANCE = 5e-4
MAX_PASSES = 500

_CONTEXT_MULTIPLIERS = [f"{factor}_multiplier" for factor in CONTEXT_FACTORS]
_CONTEXT_EFFECT_SQL = " * ".join(_CONTEXT_MULTIPLIERS)
_FITTED_UNITS_SQL = f"lines * product_multiplier * {_CONTEXT_EFFECT_SQL}"


@dataclass(frozen=True)
class FactorFit:
    """Estimates per factor and level, the number of passes, and whether the fit converged."""

    levels: DataFrame
    passes: int
    converged: bool


def build_demand_cells(
    sales: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate sales into ``lines`` and ``units`` per known product and context."""
    return (
        sales.filter(
            "quantity_sold > 0 AND date IS NOT NULL AND promotion_flag IN (0, 1)"
        )
        .join(stores.select("store_id", "store_type", "region").dropna(), "store_id")
        .groupBy(
            col("product_id").alias("product"),
            "store_type",
            "region",
            month("date").alias("month"),
            flag(is_weekend("date")).alias("weekend"),
            col("promotion_flag").alias("promotion"),
        )
        .agg(count("*").alias("lines"), F.sum("quantity_sold").alias("units"))
        .join(products.selectExpr("product_id AS product"), "product")
    )


def _fit_products(cells: DataFrame, contexts: DataFrame) -> DataFrame:
    """Join the context multipliers to the cells and fit each product's multiplier given them."""
    product_window = Window.partitionBy("product")
    expected = F.sum(expr(f"lines * {_CONTEXT_EFFECT_SQL}")).over(product_window)
    return cells.join(
        contexts.select(*CONTEXT_FACTORS, *_CONTEXT_MULTIPLIERS), CONTEXT_FACTORS
    ).withColumn("product_multiplier", F.sum("units").over(product_window) / expected)


def _rescale_factor(contexts: DataFrame, factor: str) -> DataFrame:
    """Rescale each factor level to its actual units and add its relative error to ``misfit``."""
    correction = expr(
        f"sum(units) / sum(exposure * {_CONTEXT_EFFECT_SQL}) AS correction"
    )
    return (
        contexts.join(contexts.groupBy(factor).agg(correction), factor)
        .withColumn(f"{factor}_multiplier", expr(f"{factor}_multiplier * correction"))
        .withColumn("misfit", expr("misfit + abs(correction - 1)"))
        .drop("correction")
    )


def _fit(cells: DataFrame, scratch: Output) -> tuple[DataFrame, int]:
    """Scan the cells once per pass and rescale the five context factors on per-context aggregates.

    The contexts are written to disk between steps so that Spark has accurate size statistics when
    choosing a join strategy.
    """
    unit_multipliers = dict.fromkeys(_CONTEXT_MULTIPLIERS, lit(1.0))
    contexts = scratch.overwrite(
        "neutral",
        cells.select(CONTEXT_FACTORS).distinct().withColumns(unit_multipliers),
    )
    for passes in range(1, MAX_PASSES + 1):
        sums = (
            _fit_products(cells, contexts)
            .groupBy(*CONTEXT_FACTORS, *_CONTEXT_MULTIPLIERS)
            .agg(
                F.sum("units").alias("units"),
                expr("sum(lines * product_multiplier) AS exposure"),
                lit(0.0).alias("misfit"),
            )
        )
        rescaled = reduce(
            _rescale_factor, CONTEXT_FACTORS, scratch.overwrite(f"sums-{passes}", sums)
        )
        contexts = scratch.overwrite(f"contexts-{passes}", rescaled)
        if contexts.filter(col("misfit") > TOLERANCE).isEmpty():
            break
    return _fit_products(cells, contexts), passes


def _summarise_factor_levels(fitted: DataFrame) -> DataFrame:
    levels_sql = ", ".join(
        f"struct('{name}' AS factor, string({name}) AS level, {name}_multiplier AS multiplier)"
        for name in FACTORS
    )
    return (
        fitted.selectExpr(
            "lines",
            "units",
            f"{_FITTED_UNITS_SQL} AS fitted",
            f"inline(array({levels_sql}))",
        )
        .groupBy("factor", "level")
        .agg(
            F.sum("lines").alias("sales_lines"),
            F.sum("units").alias("actual_units"),
            F.max("multiplier").alias("multiplier"),
            F.sum("fitted").alias("fitted_units"),
        )
    )


def fit_factors(cells: DataFrame) -> FactorFit:
    """Fit the multipliers, normalising each context factor's first level to 1.

    The product multipliers absorb the overall scale.
    """
    scratch = Output(cells.sparkSession, "demand_factors")
    fitted, passes = _fit(scratch.overwrite("cells", cells), scratch)
    levels = checkpoint(_summarise_factor_levels(fitted))
    summaries = (
        levels.groupBy("factor")
        .agg(
            min_by("multiplier", "level").alias("base"),
            expr("max(abs(fitted_units / actual_units - 1)) AS misfit"),
        )
        .collect()
    )
    base_multipliers = {
        row.factor: row.base for row in summaries if row.factor in CONTEXT_FACTORS
    }
    base_multipliers["product"] = 1 / prod(base_multipliers.values())
    return FactorFit(
        levels.withColumn(
            "multiplier", col("multiplier") / map_lookup("factor", base_multipliers)
        ),
        passes,
        converged=all(row.misfit <= TOLERANCE for row in summaries),
    )


def demand_factor_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate product, store type, region, month, weekend and promotion factors from sales."""
    data = Dataset(spark, data_dir)
    fit = fit_factors(build_demand_cells(data.sales, data.products, data.stores))
    output = Output(spark, "demand_factor_fit", output_dir)
    output.report(passes=fit.passes, converged=fit.converged)
    return fit.levels
