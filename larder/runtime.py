"""Spark session setup, partition tuning, checkpointing and concurrency helpers."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from threading import Lock
from typing import TypeVar
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from larder.errors import LarderError

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketch and list aggregates fall back from hash to sort-based aggregation at this many groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Config key for the target bytes per scan or shuffle task. Rows expand to about 15 times their
# Parquet size during a sort, so Spark's default of 128 MB would need about 2 GB of memory.
TASK_BYTES_KEY = "spark.larder.taskBytes"
DEFAULT_TASK_BYTES = "16m"

# Cap on auto-tuned shuffle partitions. More are costly to track and must be configured explicitly.
MAX_SHUFFLE_PARTITIONS = 20_000

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_folder_lock = Lock()
_sizing_lock = Lock()


def build_session(
    app_name: str = "larder",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect job results."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries keep those they started with."""
    original_settings = spark.conf.getAll
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in settings:
            if key in original_settings:
                spark.conf.set(key, original_settings[key])
            else:
                spark.conf.unset(key)


def _parse_bytes(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _task_bytes(spark: SparkSession) -> int:
    return _parse_bytes(spark.conf.get(TASK_BYTES_KEY, DEFAULT_TASK_BYTES))


def estimate_task_count(spark: SparkSession, input_bytes: int) -> int:
    """Return the number of tasks needed to process ``input_bytes`` at the target task size."""
    return -(-input_bytes // _task_bytes(spark))


def cap_to_task_size(spark: SparkSession, config_key: str) -> str:
    """Return the session's value for a byte-size setting, capped at the target task size."""
    return str(min(_parse_bytes(spark.conf.get(config_key)), _task_bytes(spark)))


def tune_partition_sizes(spark: SparkSession, input_bytes: int) -> None:
    """Tune scan and shuffle partitioning so task size stays bounded for a table of this size.

    Spark sizes tasks only when an action runs, so the settings remain on the session. Tuning never
    increases task size and is a no-op for a table that fits in one task.
    """
    task_count = estimate_task_count(spark, input_bytes)
    if task_count <= 1:
        return
    with _sizing_lock:
        for config_key in (MAX_PARTITION_BYTES_KEY, _ADVISORY_PARTITION_BYTES_KEY):
            spark.conf.set(config_key, cap_to_task_size(spark, config_key))
        default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
        target_partitions = min(2 * task_count, MAX_SHUFFLE_PARTITIONS)
        if target_partitions > int(
            spark.conf.get(_INITIAL_PARTITIONS_KEY, default_partitions)
        ):
            spark.conf.set(_INITIAL_PARTITIONS_KEY, target_partitions)


def get_shared_folder(spark: SparkSession) -> str:
    """The working folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a session on a single machine falls back to a temporary folder without that setting.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise LarderError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="larder-")
        if not checkpoint_dir or urlsplit(shared_dir).path not in checkpoint_dir:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory so executor loss cannot change its contents."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``func`` concurrently to a small number of items and return results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(func, item) for item in items)))
    )
