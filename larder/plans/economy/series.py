"""Parse saved time series responses and correlate the series with category revenue."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    covar_pop,
    expr,
    stddev_pop,
    try_divide,
    when,
)

from larder.functions.dates import date_literal, month_start
from larder.functions.parsing import parse_column
from larder.operators.documents import explode_elements, parse_lists
from larder.operators.frames import prepare_lookup_table
from larder.runtime import run_concurrently
from larder.schema import DATE, DOUBLE, SERIES_RESPONSES
from larder.sources import Dataset, Output

FIRST_OBSERVATION = date(2020, 1, 1)
MAX_LAG_MONTHS = 3
MIN_PAIRED_MONTHS = 6


def parse_observations(
    responses: DataFrame, since: date = FIRST_OBSERVATION
) -> DataFrame:
    """Return one row per observation on or after ``since``. Non-numeric values become null."""
    elements = explode_elements(
        parse_lists(responses, "observations"), "date string, value string"
    )
    return elements.select(
        parse_column("fields.date", DATE).alias("date"),
        parse_column("fields.value", DOUBLE).alias("value"),
        "series_id",
        coalesce("series_name", "series_id").alias("series_name"),
    ).filter(col("date") >= date_literal(since))


def correlate_with_revenue(
    observations: DataFrame,
    sales: DataFrame,
    products: DataFrame,
    max_lag_months: int = MAX_LAG_MONTHS,
) -> DataFrame:
    """Compute the Pearson correlation of each category's monthly revenue with each lagged series.

    Both sides are aggregated by month before joining. The result is null if either is constant.
    """
    # Averaging equal doubles adds floating-point error, so a constant series would appear to vary.
    monthly_mean = expr("if(min(value) = max(value), min(value), avg(value)) AS level")
    series = (
        observations.filter("value IS NOT NULL")
        .groupBy("series_id", month_start("date").alias("series_month"))
        .agg(monthly_mean)
    )
    revenue = (
        sales.groupBy("product_id", month_start("date").alias("month"))
        .agg(F.sum("revenue").alias("revenue"))
        .join(products.select("product_id", "category").dropna(), "product_id")
        .groupBy("category", "month")
        .agg(F.sum("revenue").cast(DOUBLE).alias("revenue"))
        .filter("revenue IS NOT NULL")
        .selectExpr("*", f"explode(sequence(0, {max_lag_months})) AS lag_months")
        .withColumn("series_month", expr("add_months(month, -lag_months)"))
    )
    both_vary = expr("min(revenue) < max(revenue) AND min(level) < max(level)")
    stddev_product = stddev_pop("revenue") * stddev_pop("level")
    correlation = when(
        both_vary, try_divide(covar_pop("revenue", "level"), stddev_product)
    )
    return (
        series.join(prepare_lookup_table(revenue), "series_month")
        .groupBy("series_id", "category", "lag_months")
        .agg(count("*").alias("months"), correlation.alias("correlation"))
        .filter(col("months") >= MIN_PAIRED_MONTHS)
    )


def series_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    since: date = FIRST_OBSERVATION,
    folder_per_series: bool = True,
) -> DataFrame:
    """Write all observations to a combined table and to per-series partitions sorted by date.

    Series with no observations are counted and listed in ``series_without_observations``. With
    millions of series, disable ``folder_per_series`` and filter the combined table instead.
    """
    responses = Dataset(spark, data_dir).table(SERIES_RESPONSES)
    output = Output(spark, "series_ingest", output_dir)
    sort_cols = ["series_id", "date"]
    observations = parse_observations(responses, since).sortWithinPartitions(*sort_cols)
    combined = output.overwrite("series_observations", observations)

    def write_series_partitions() -> None:
        if folder_per_series:
            # Write cost scales with directory count, not size, so use all cores even on small data.
            num_partitions = max(
                spark.sparkContext.defaultParallelism, len(combined.inputFiles())
            )
            writer = (
                combined.repartition(num_partitions, "series_id")
                .sortWithinPartitions(*sort_cols)
                .write
            )
            writer.mode("overwrite").partitionBy("series_id").parquet(
                output.path("series")
            )

    empty_series = responses.select("series_id", "series_name").join(
        combined.select("series_id").distinct(), "series_id", "left_anti"
    )
    empty_series_count, _ = run_concurrently(
        spark,
        lambda: output.overwrite("series_without_observations", empty_series).count(),
        write_series_partitions,
    )
    output.report(series_without_observations=empty_series_count)
    return combined


def revenue_series_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each category's monthly revenue with each series at lags of up to three months."""
    dataset = Dataset(spark, data_dir)
    observations = parse_observations(dataset.table(SERIES_RESPONSES))
    return correlate_with_revenue(observations, dataset.sales, dataset.products)
