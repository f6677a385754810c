"""Write a job's output tables and run metrics."""

import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from larder.runtime import new_scratch_path
from larder.schema import Feed
from larder.sources.periods import MONTH_COLUMN, fact_day, month_key
from larder.sources.storage import Storage, join
from larder.sources.tables import CSV_DIALECT

log = logging.getLogger("larder")

_COLUMNS_FILE = "_columns"


class Output:
    """A job's output directory. Defaults to a new path in the shared scratch directory."""

    def __init__(self, spark: SparkSession, job: str, output_dir: str | None = None):
        self.spark = spark
        self.job = job
        self.folder = str(output_dir) if output_dir else new_scratch_path(spark, job)
        self.storage = Storage(spark)

    def path(self, *parts: str) -> str:
        return join(self.folder, *parts)

    def overwrite(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a Parquet table and read it back."""
        df.write.mode("overwrite").parquet(self.path(table))
        return self.spark.read.schema(df.schema).parquet(self.path(table))

    def overwrite_fact(
        self, feed: Feed, df: DataFrame, by_month: bool = False
    ) -> DataFrame:
        """Overwrite a feed's processed table and read it back.

        With ``by_month``, the table is partitioned by month and the result includes that column.
        """
        if not by_month:
            return self.overwrite(feed.processed_name, df)
        with_month_df = df.withColumn(MONTH_COLUMN, month_key(fact_day(feed)))
        return self.overwrite_months(
            feed, with_month_df.hint("rebalance", MONTH_COLUMN)
        )

    def overwrite_months(self, feed: Feed, df: DataFrame) -> DataFrame:
        """Overwrite a feed's processed table with data already partitioned by the month column."""
        self._write_folders(feed.processed_name, df, [MONTH_COLUMN], feed.day_column)
        return self.spark.read.schema(df.schema).parquet(self.path(feed.processed_name))

    def write_partitioned(
        self,
        table: str,
        df: DataFrame,
        partition_cols: Sequence[str],
        sort_col: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Overwrite an entire partitioned table with sorted, evenly sized files.

        ``transform`` is applied after the shuffle, so the columns it derives are not shuffled.
        """
        rebalanced_df = df.hint("rebalance", *partition_cols)
        self._write_folders(
            table,
            transform(rebalanced_df) if transform else rebalanced_df,
            partition_cols,
            sort_col,
        )

    def _write_folders(
        self, table: str, df: DataFrame, partition_cols: Sequence[str], sort_col: str
    ) -> None:
        sorted_df = df.sortWithinPartitions(*partition_cols, sort_col)
        writer = sorted_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*partition_cols).parquet(self.path(table))

    def declare(self, table: str, schema: StructType) -> DataFrame:
        """Save the schema that ``read`` uses for a table, even if its files have extra columns."""
        self.storage.write_text(self.path(table, _COLUMNS_FILE), schema.toDDL())
        return self.read(table)

    def read(self, table: str) -> DataFrame:
        reader = self.spark.read
        schema_path = self.path(table, _COLUMNS_FILE)
        if self.storage.exists(schema_path):
            reader = reader.schema(self.storage.read_text(schema_path))
        return reader.parquet(self.path(table))

    def overwrite_csv(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table as CSV files with headers and read it back."""
        df.write.mode("overwrite").options(**CSV_DIALECT).csv(self.path(table))
        return (
            self.spark.read.schema(df.schema)
            .options(**CSV_DIALECT)
            .csv(self.path(table))
        )

    def report(self, **metrics: object) -> None:
        """Log the run's metrics and write them to ``_reports/<job>.json``."""
        text = json.dumps(metrics, default=str)
        log.info("%s in %s: %s", self.job, self.folder, text)
        self.storage.write_text(self.path("_reports", f"{self.job}.json"), text + "\n")
