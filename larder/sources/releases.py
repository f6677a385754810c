"""Publish a set of tables atomically, so that readers never see a partial load."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from larder.errors import MissingInputError
from larder.schema import FEEDS_BY_NAME
from larder.sources.output import Output
from larder.sources.periods import MONTH_COLUMN, Period
from larder.sources.storage import Storage, join


class Releases:
    """Versioned releases of the tables in a directory.

    Each release is written to its own subdirectory and becomes current once a numbered commit file
    in ``_releases`` points to it. A load that fails or stops before then is invisible to readers.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir
        self._log = join(base_dir, "_releases")
        self._storage = Storage(spark)

    def current(self) -> str | None:
        """Return the directory of the latest committed release, if there is one."""
        commits = self._storage.names(self._log)
        if not commits:
            return None
        return join(self._folder, self._storage.read_text(join(self._log, commits[-1])))

    def read_all(
        self, tables: Iterable[str], period: Period = Period()
    ) -> dict[str, DataFrame]:
        """Read tables from the latest release as a consistent snapshot, even during a load.

        The five fact tables are filtered to ``period``, and other month partitions are pruned.
        """
        release_dir = self.current()
        if release_dir is None:
            raise MissingInputError(f"nothing has been released in {self._folder}")
        release = Output(self._spark, "release", release_dir)

        def read_table(table: str) -> DataFrame:
            df = release.read(table)
            feed = FEEDS_BY_NAME.get(table)
            return period.of(df, feed) if feed else df.drop(MONTH_COLUMN)

        return {table: read_table(table) for table in tables}

    def read(self, table: str, period: Period = Period()) -> DataFrame:
        return self.read_all([table], period)[table]

    @contextmanager
    def draft(self) -> Iterator[Output]:
        """Yield a staging output and commit it as the current release if the block succeeds.

        The commit fails if a concurrent load has published a release in the meantime.
        """
        version = f"{int(max(self._storage.names(self._log), default=0)) + 1:08d}"
        name = f"release-{version}-{uuid.uuid4().hex[:8]}"
        yield Output(self._spark, name, join(self._folder, name))
        self._storage.commit_text(self._log, version, name)
