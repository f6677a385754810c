"""Helpers for running vectorized code on executors over text chunks of bounded byte size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from larder.runtime import new_scratch_path
from larder.sources.storage import Storage

# Target chunk size. Texts are never split, so a long text can push its chunk over the target.
CHUNK_BYTES = 2**20

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_to: set[str] = set()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on every executor, including those added later."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        path = new_scratch_path(spark, "library") + ".zip"
        Storage(spark).write_bytes(path, buffer.getvalue())
        sc.addPyFile(Storage(spark).uri(path))
        _shipped_to.add(sc.applicationId)


def broadcast(value: object) -> Broadcast:
    """Broadcast a value of bounded size to the executors."""
    return SparkSession.active().sparkContext.broadcast(value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _chunk_bounds(values: pa.Array, chunk_bytes: int) -> Iterable[tuple[int, int]]:
    # The Arrow and NumPy allocators each retain memory freed by the previous batch, and neither
    # can reuse the other's.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    return pairwise([0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(values)])


def chunked_arrow_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF run per chunk. Its first argument must be string or binary."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        bounds = _chunk_bounds(columns[0], chunk_bytes)
        return pa.concat_arrays(
            [func(*(column[start:end] for column in columns)) for start, end in bounds]
        )

    ship_library(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not repeat it in each filter on its result.
    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def map_chunks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to the chunks of each partition. The last column must be string or binary."""

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            batch[start:end]
            for batch in batches
            for start, end in _chunk_bounds(batch.columns[-1], chunk_bytes)
        )

    ship_library(df.sparkSession)
    return df.mapInArrow(apply_in_chunks, schema)
