"""Forecast weekly unit sales per product.

A product's level is the exponentially weighted mean of its seasonally adjusted daily sales.
Seasonality is a monthly index pooled over all products, and the half-life is selected by
backtesting on the last four weeks of the history. If a product has gone without sales for longer
than its sales frequency suggests, its forecast is discounted by the probability of delisting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    element_at,
    expm1,
    expr,
    least,
    lit,
    posexplode,
    unix_date,
    when,
)

from larder.functions.dates import date_literal
from larder.functions.numbers import total
from larder.rules import CALENDAR_END, CALENDAR_START
from larder.runtime import checkpoint
from larder.sources import Dataset, Output

HORIZON_WEEKS = 4

# Candidate half-lives for the exponential weighting, in days. Ties go to the first listed.
HALF_LIVES = (56, 14, 28, 112, 224)

# Daily probability that a product is delisted.
DELISTING_RATE = 1 / 2000


def _seasonal_index(history: DataFrame) -> list[float]:
    """Return each month's mean sales line quantity relative to the product's overall mean.

    Unlike monthly totals, this index is not skewed by products being added or delisted.
    """
    product_window = Window.partitionBy("product_id")
    mean_line_units = F.sum("units").over(product_window) / F.sum("lines").over(
        product_window
    )
    index = dict(
        history.groupBy("product_id", F.month("date").alias("month"))
        .agg(F.sum("units").alias("units"), F.sum("lines").alias("lines"))
        .withColumn("usual_lines", col("units") / mean_line_units)
        .groupBy("month")
        .agg(expr("sum(usual_lines) / sum(lines)"))
        .collect()
    )
    return [index.get(month, 1.0) for month in range(1, 13)]


def _forecast_from(
    daily_sales: DataFrame,
    origin: int,
    seasonal_index: Sequence[float],
    half_lives: Sequence[int],
) -> DataFrame:
    """Return weekly ``forecast_<half life>`` columns from day ``origin``, using only earlier days."""
    index_array = lit(list(seasonal_index))

    def get_seasonal_factor(day: Column) -> Column:
        return element_at(index_array, F.month(day))

    def sum_week_units(week: int) -> Column:
        return total(expr(f"if(-age BETWEEN {7 * week} AND {7 * week + 6}, units, 0)"))

    is_past = col("age") > 0
    decays = {half_life: 0.5 ** (1 / half_life) for half_life in half_lives}
    adjusted_units = when(is_past, col("units") / get_seasonal_factor(col("date")))
    product_stats = (
        daily_sales.withColumn("age", origin - unix_date("date"))
        .groupBy("product_id")
        .agg(
            F.max("age").alias("days_listed"),
            F.min(when(is_past, col("age") - 1)).alias("days_silent"),
            count_if(is_past).alias("selling_days"),
            sum_week_units(-1).alias("baseline_units"),
            array(*map(sum_week_units, range(HORIZON_WEEKS))).alias("weeks"),
            *(
                F.sum(adjusted_units * F.pow(decay, col("age") - 1)).alias(
                    f"faded_{half_life}"
                )
                for half_life, decay in decays.items()
            ),
        )
        .filter("selling_days > 0")
    )

    sale_rate = expr("selling_days / (days_listed - days_silent + 7)")
    odds_delisted = (
        DELISTING_RATE
        * expm1(least(sale_rate * col("days_silent"), lit(50)))
        / sale_rate
    )
    week_start = date_from_unix_date(origin + 7 * col("week"))
    weekly_seasonality = sum(
        get_seasonal_factor(date_add(week_start, day)) for day in range(7)
    )

    def forecast(half_life: int, decay: float) -> Column:
        level = (
            col(f"faded_{half_life}") * (1 - decay) / (1 - F.pow(decay, "days_listed"))
        )
        units = level * weekly_seasonality / (1 + odds_delisted)
        return F.round(units, 3).alias(f"forecast_{half_life}")

    return product_stats.select(
        "*", posexplode("weeks").alias("week", "actual_units")
    ).select(
        "product_id",
        week_start.alias("week_start"),
        "actual_units",
        "baseline_units",
        *(forecast(half_life, decay) for half_life, decay in decays.items()),
    )


def sum_absolute_errors(forecasts: DataFrame, columns: Sequence[str]) -> list[float]:
    """Return each column's total absolute error against ``actual_units``."""
    error_exprs = (
        f"round(nvl(sum(abs({column} - actual_units)), 0), 3)" for column in columns
    )
    return list(forecasts.selectExpr(*error_exprs).first())


def forecast_weeks(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Hold out the last four weeks of sales and return their forecasts alongside the actuals.

    ``baseline_units`` is a naive forecast that repeats the last week before the holdout.
    """
    daily_sales = checkpoint(
        sales.filter("quantity_sold > 0")
        .filter(
            col("date").between(
                date_literal(CALENDAR_START), date_literal(CALENDAR_END)
            )
        )
        .groupBy("product_id", "date")
        .agg(F.sum("quantity_sold").alias("units"), count("*").alias("lines"))
        .join(products.select("product_id"), "product_id")
    )
    horizon = 7 * HORIZON_WEEKS
    (last_day,) = daily_sales.selectExpr("nvl(unix_date(max(date)), 0)").first()
    origin = last_day + 1 - horizon
    history = daily_sales.filter(unix_date("date") < origin)
    seasonal_index = _seasonal_index(history)

    backtest = _forecast_from(history, origin - horizon, seasonal_index, HALF_LIVES)
    errors = sum_absolute_errors(
        backtest, [f"forecast_{half_life}" for half_life in HALF_LIVES]
    )
    best_half_life = HALF_LIVES[errors.index(min(errors))]
    forecasts = _forecast_from(daily_sales, origin, seasonal_index, [best_half_life])
    return forecasts.withColumnRenamed(f"forecast_{best_half_life}", "forecast_units")


def demand_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each product's weekly units four weeks ahead and report the holdout error."""
    data = Dataset(spark, data_dir)
    forecasts = checkpoint(forecast_weeks(data.sales, data.products))
    model_error, baseline_error = sum_absolute_errors(
        forecasts, ["forecast_units", "baseline_units"]
    )
    Output(spark, "demand_forecast", output_dir).report(
        model_error=model_error, baseline_error=baseline_error
    )
    return forecasts
