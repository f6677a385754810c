"""Stream feed files from a landing directory and run checkpointed queries over them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from larder.operators.cleaning import parse_feed
from larder.runtime import MAX_PARTITION_BYTES_KEY, temporary_settings, cap_to_task_size
from larder.schema import BIGINT, TEXT, Feed, to_ddl
from larder.sources import Output
from larder.sources.storage import join
from larder.sources.tables import CSV_DIALECT

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Late records are always accepted, so state is never evicted and must be on disk, not on the heap.
# The session's own settings override these defaults.
ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    # Each state partition holds its own write buffer in executor memory, even between batches.
    f"{_STATE_STORE_PREFIX}.rocksdb.writeBufferSizeMB": "16",
}

# Spark fills a column missing from a file with its default. These sentinels distinguish that from a
# stored null. CSV files do not need them, because Spark validates the header.
_MISSING_COLUMN_SENTINELS = {
    TEXT: "'<no such column in this file>'",
    BIGINT: f"{1 - 2**63}L",
}


def _fail_on_missing_columns(df: DataFrame, feed: Feed) -> DataFrame:
    checks = {
        name: f"`{name}` <=> {_MISSING_COLUMN_SENTINELS[data_type]}"
        for name, data_type in feed.raw.columns.items()
    }
    missing_names = ", ".join(
        f"if({is_missing}, '{name}', NULL)" for name, is_missing in checks.items()
    )
    message = f"concat(_metadata.file_path, ' lacks required columns: ', concat_ws(', ', {missing_names}))"
    # The nondeterministic rand() stops later filters from being pushed down past this check.
    raise_sql = f"isnull(raise_error({message})) AND rand() > 0.5"
    return df.filter(f"if({' OR '.join(checks.values())}, {raise_sql}, true)").select(
        *checks
    )


@dataclass(frozen=True)
class Arrivals:
    """File source and trigger settings for a streaming job.

    Feed files contain the declared columns and ``line_no``, and may land anywhere under
    ``<landing_dir>/<feed name>``. A job processes all new files and stops, or keeps running if
    ``every`` sets a trigger interval such as ``"1 minute"``. ``state_partitions`` is fixed on a
    job's first run and defaults to the session's number of shuffle partitions.
    """

    landing_dir: str
    file_format: str = "parquet"
    files_per_batch: int | None = None
    every: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, feed: Feed) -> DataFrame:
        """Read a feed as a typed streaming DataFrame.

        If a file lacks a declared column, its batch fails before committing, with an error naming
        the file. Once the file is fixed, a restart reprocesses it.
        """
        schema = StructType.fromDDL(to_ddl(feed.raw.columns))
        if self.file_format != "csv":
            for field in schema:
                field.metadata = {
                    "EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[
                        feed.raw.columns[field.name]
                    ]
                }
        reader = spark.readStream.format(self.file_format).schema(schema)
        # By default, Spark ignores files more than a week older than the newest one.
        reader = reader.options(recursiveFileLookup="true", maxFileAge="36500d")
        if self.file_format == "csv":
            reader = reader.options(**CSV_DIALECT)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        raw_df = reader.load(join(self.landing_dir, feed.name))
        return parse_feed(_fail_on_missing_columns(raw_df, feed), feed)

    def start(
        self, writer: DataStreamWriter, output: Output, name: str
    ) -> StreamingQuery:
        """Start a streaming query, checkpointing to ``_progress/<name>`` under ``output``."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", output.path("_progress", name))
        session_conf = output.spark.conf.getAll
        settings = {
            key: value
            for key, value in ROCKSDB_STATE_SETTINGS.items()
            if key not in session_conf
        }
        settings[MAX_PARTITION_BYTES_KEY] = cap_to_task_size(
            output.spark, MAX_PARTITION_BYTES_KEY
        )
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with temporary_settings(output.spark, settings):
            return writer.trigger(**trigger).start()

    def follow(
        self,
        changes_df: DataFrame,
        output: Output,
        write_batch: Callable[[DataFrame, int], object],
    ) -> None:
        """Run the stream until it terminates, calling ``write_batch`` on each micro-batch.

        ``write_batch`` must be idempotent, because the last batch may be replayed.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            write_batch(batch_df, batch_id)

        writer = changes_df.writeStream.outputMode("update").foreachBatch(process_batch)
        query = self.start(writer, output, output.job)
        try:
            query.awaitTermination()
        finally:
            query.stop()
