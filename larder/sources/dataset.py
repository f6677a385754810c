"""Load the tables in a data directory as typed DataFrames."""

from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from larder import schema
from larder.errors import MissingInputError
from larder.operators.cleaning import clean_feed, parse_feed
from larder.runtime import checkpoint
from larder.schema import Feed, Table
from larder.sources.periods import MONTH_COLUMN, Period
from larder.sources.storage import Storage, join
from larder.sources.tables import (
    Layout,
    combine_layouts,
    read_json_files,
    read_layouts,
    read_table,
)


class Dataset:
    """Reader for the raw feeds, master data, saved responses and cleaned facts of ``data_dir``.

    A table is a file or directory named ``<name>.parquet``, ``<name>.csv`` or ``<name>``. Facts are
    read from ``processed_dir`` (default ``<data_dir>/processed``) if the cleaning job has written
    them; otherwise the raw feed is cleaned on the fly, computing only the columns that are used.
    ``processed_only`` disables this fallback. Facts are filtered to ``period``.
    Set ``single_line_csv`` only if no CSV value spans lines; it makes large files splittable.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        processed_dir: str | None = None,
        *,
        processed_only: bool = False,
        period: Period = Period(),
        single_line_csv: bool = False,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.processed_dir = processed_dir or join(data_dir, "processed")
        self._processed_only = processed_only
        self._period = period
        self._single_line_csv = single_line_csv
        self._storage = Storage(spark)

    def _path(self, name: str) -> str | None:
        candidates = (
            join(self.data_dir, name + suffix) for suffix in (".parquet", ".csv", "")
        )
        return next(filter(self._storage.exists, candidates), None)

    def _processed_path(self, feed: Feed) -> str | None:
        path = join(self.processed_dir, feed.processed_name)
        return path if self._storage.is_complete(path) else None

    def _locate(self, name: str) -> str:
        path = self._path(name)
        if path is None:
            raise MissingInputError(f"missing inputs in {self.data_dir}: {name}")
        return path

    def is_processed(self, feed: Feed) -> bool:
        return self._processed_path(feed) is not None

    def has(self, table: Table | Feed) -> bool:
        """Return whether the table exists. A feed may exist in raw or processed form."""
        if self._path(table.name):
            return True
        return isinstance(table, Feed) and self.is_processed(table)

    def require(self, *tables: Table | Feed) -> None:
        """Raise ``MissingInputError`` listing all missing tables, if there are any."""
        missing = [table.name for table in tables if not self.has(table)]
        if missing:
            raise MissingInputError(
                f"missing inputs in {self.data_dir}: {', '.join(missing)}"
            )

    def layouts(self, table: Table) -> list[Layout]:
        return read_layouts(
            self.spark, self._locate(table.name), table, self._single_line_csv
        )

    def table(self, table: Table, required: Iterable[str] | None = None) -> DataFrame:
        return combine_layouts(self.layouts(table), table, required)

    def typed(self, feed: Feed) -> DataFrame:
        """Read a raw feed and parse it to its declared types, without deduplicating."""
        return parse_feed(self.table(feed.raw), feed)

    def processed(self, feed: Feed) -> DataFrame:
        """Read a feed's processed fact table. Raises if it is missing or partially written."""
        path = self._processed_path(feed)
        if path is None:
            missing = feed.processed_name
            raise MissingInputError(
                f"missing inputs in {self.processed_dir}: {missing}"
            )
        columns = {**feed.processed.columns, MONTH_COLUMN: schema.INT}
        table = Table(feed.processed_name, columns, optional=(MONTH_COLUMN,))
        return self._period.of(read_table(self.spark, path, table), feed)

    def fact(
        self, feed: Feed, reread: Sequence[str] = (), prefer_raw: bool = False
    ) -> DataFrame:
        """Return a feed's fact table, preferring processed data unless ``prefer_raw`` is set.

        Multi-pass jobs list the columns they need in ``reread``, and only those are selected.
        A raw feed is then cleaned once and checkpointed rather than recomputed on every pass.
        """
        use_raw = not self.is_processed(feed) or (prefer_raw and self._path(feed.name))
        if self._processed_only or not use_raw:
            return self.processed(feed).select(*reread or "*")
        cleaned_df = self._period.of(clean_feed(self.table(feed.raw), feed), feed)
        return checkpoint(cleaned_df.select(*reread)) if reread else cleaned_df

    @cached_property
    def sales(self) -> DataFrame:
        return self.fact(schema.SALES)

    @cached_property
    def inventory(self) -> DataFrame:
        return self.fact(schema.INVENTORY)

    @cached_property
    def orders(self) -> DataFrame:
        return self.fact(schema.ORDERS)

    @cached_property
    def shipments(self) -> DataFrame:
        return self.fact(schema.SHIPMENTS)

    @cached_property
    def lot_counts(self) -> DataFrame:
        return self.fact(schema.LOT_COUNTS)

    @cached_property
    def products(self) -> DataFrame:
        return self.table(schema.PRODUCTS)

    @cached_property
    def stores(self) -> DataFrame:
        return self.table(schema.STORES)

    @cached_property
    def suppliers(self) -> DataFrame:
        return self.table(schema.SUPPLIERS)

    @cached_property
    def warehouses(self) -> DataFrame:
        return self.table(schema.WAREHOUSES)

    @cached_property
    def store_warehouses(self) -> DataFrame:
        """Each store's warehouse, from the store master or else from the mapping table."""
        if "warehouse_id" in self.stores.columns:
            return self.stores.select(*schema.STORE_WAREHOUSES.columns)
        return self.table(schema.STORE_WAREHOUSES)

    @cached_property
    def product_files(self) -> DataFrame:
        """The saved catalog, read from a directory of JSON files or a table of their contents."""
        path = self._locate(schema.PRODUCT_FILES.name)
        sample_file = self._storage.any_data_file(path)
        if sample_file and not sample_file.endswith((".parquet", ".csv")):
            return read_json_files(self.spark, path)
        return read_table(self.spark, path, schema.PRODUCT_FILES)
