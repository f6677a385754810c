"""The ``warc`` data source: one row per record, read and written by the executors.

Scans are planned from the file listing. Predicates on header columns are pushed down, and the
content blocks of non-matching records are skipped without being decoded.
"""

import io
import operator
import posixpath
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.functions import spark_partition_id

from larder.llm.warc.records import (
    BLANK_LINE,
    MalformedArchiveError,
    RecordCursor,
    format_record,
    gzip_member,
)
from larder.llm.workers import ship_library
from larder.sources.storage import Storage

# Header fields exposed as top-level columns. All others go in the ``headers`` map.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
SCHEMA = ", ".join(f"{column} string" for column in FIELDS) + (
    ", content_length long, headers map<string, string>, http_header string, payload binary"
)
SPLIT_BYTES = 32 * 2**20
FILE_BYTES = 2**30

_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(FIELDS, pa.string())
    | {
        "content_length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_header": pa.string(),
        "payload": pa.binary(),
    }
)
_SUFFIXES = (".warc", ".warc.gz")
# Each output file has a sidecar index of record start offsets, which makes it splittable.
_OFFSETS_SUFFIX = ".offsets"
_OFFSET_SPACING = 2**18
_OPEN_COST_BYTES = 4 * 2**20
_BUFFER_BYTES = 2**18
_BATCH_BYTES = 4 * 2**20
_ROW_BYTES = 1024
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}
_NULL_TESTS = (api.IsNull, api.IsNotNull, api.EqualNullSafe)


def read_warc(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    payloads: bool = True,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read records from a ``.warc`` or ``.warc.gz`` file, or recursively from a directory.

    Predicates in ``where`` on header columns are pushed down to the scan. Missing fields are null.
    The block of an HTTP message is split into ``http_header`` and ``payload``; any other block goes
    entirely into ``payload``. With ``payloads=False`` both are null and no block is decoded. A
    directory with no archives yields no rows; a corrupt archive raises an error naming the file.
    """
    _register_data_source(spark)
    reader = spark.read.format("warc").options(
        payloads=payloads, split_bytes=split_bytes
    )
    # Spark 4.1 applies the predicates last pushed into a Python source to all scans of it. This
    # always-true, nondeterministic filter blocks further pushdown, so the result is safe to reuse.
    return (
        reader.load(Storage(spark).uri(path))
        .filter(where)
        .filter(spark_partition_id() >= 0)
    )


def write_warc(
    records: DataFrame,
    output_dir: str,
    gzip_level: int = 1,
    file_bytes: int = FILE_BYTES,
) -> None:
    """Append records to a directory as new files, committed only after all tasks succeed.

    The schema is that of :func:`read_warc`. Missing columns are treated as null, extra columns are
    ignored, and a null payload is written as empty. Each record is a separate gzip member, unless
    ``gzip_level`` is 0.
    """
    _register_data_source(records.sparkSession)
    writer = records.write.format("warc").options(
        gzip_level=gzip_level, file_bytes=file_bytes
    )
    writer.mode("append").save(Storage(records.sparkSession).uri(output_dir))


def _register_data_source(spark: SparkSession) -> None:
    ship_library(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(api.DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> "WarcReader":
        return WarcReader(self.options)

    def writer(self, schema, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write to a new folder instead"
            )
        return WarcWriter(self.options)


@dataclass
class FileRanges(api.InputPartition):
    """The record-aligned byte ranges read by one task, as ``(path, start, end)`` tuples."""

    ranges: list[tuple[str, int, int]]


class WarcReader(api.DataSourceReader):
    def __init__(self, options: Mapping[str, str]):
        self._uri = options["path"]
        self._payloads = options.get("payloads", "true").lower() == "true"
        self._split_bytes = int(options.get("split_bytes", SPLIT_BYTES))
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self._filters = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> Sequence[FileRanges]:
        """Split large files at their indexed offsets and pack small files together."""
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        partitions, partition_bytes = [FileRanges([])], 0
        for archive in _list_archives(filesystem, root):
            for start, end in pairwise(self._cuts(filesystem, archive)):
                if (
                    partition_bytes
                    and partition_bytes + end - start > self._split_bytes
                ):
                    partitions.append(FileRanges([]))
                    partition_bytes = 0
                partitions[-1].ranges.append((archive.path, start, end))
                partition_bytes += end - start + _OPEN_COST_BYTES
        return partitions

    def _cuts(self, filesystem: fs.FileSystem, archive: fs.FileInfo) -> list[int]:
        split_offsets = [0]
        index_path = archive.path + _OFFSETS_SUFFIX
        if (
            archive.size > self._split_bytes
            and filesystem.get_file_info(index_path).is_file
        ):
            with filesystem.open_input_stream(index_path) as index_file:
                for offset in map(int, index_file.read().split()):
                    if split_offsets[-1] + self._split_bytes <= offset < archive.size:
                        split_offsets.append(offset)
        return [*split_offsets, archive.size]

    def read(self, partition: FileRanges) -> Iterator[pa.RecordBatch]:
        filesystem, _ = fs.FileSystem.from_uri(self._uri)
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(filesystem, *split) for split in partition.ranges
        ):
            rows.append(row)
            batch_bytes += _ROW_BYTES + len(row.get("payload", b""))
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)

    def _rows(
        self, filesystem: fs.FileSystem, path: str, start: int, end: int
    ) -> Iterator[dict]:
        with io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES) as file:
            cursor = RecordCursor(file, start, end)
            try:
                while (fields := cursor.next_header()) is not None:
                    row = {
                        column: fields.pop(name.lower(), None)
                        for column, name in FIELDS.items()
                    }
                    row.update(
                        content_length=int(fields.pop("content-length")), headers=fields
                    )
                    is_match = all(
                        _evaluate_filter(predicate, row) for predicate in self._filters
                    )
                    if is_match and self._payloads:
                        row.update(
                            _split_block(cursor.read_block(), row["content_type"])
                        )
                    else:
                        cursor.skip_block()
                    if is_match:
                        yield row
            except (MalformedArchiveError, zlib.error) as error:
                raise MalformedArchiveError(
                    f"{path}, near byte {file.tell()}: {error}"
                ) from error


def _list_archives(filesystem: fs.FileSystem, root: str) -> list[fs.FileInfo]:
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]

    def is_archive(entry: fs.FileInfo) -> bool:
        path_parts = posixpath.relpath(entry.path, root).split("/")
        is_hidden = any(part.startswith(("_", ".")) for part in path_parts)
        return entry.is_file and entry.path.endswith(_SUFFIXES) and not is_hidden

    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    return sorted(filter(is_archive, entries), key=lambda entry: entry.path)


def _split_block(block: bytes, content_type: str | None) -> dict:
    if (content_type or "").lower().startswith(
        "application/http"
    ) and BLANK_LINE in block:
        header, _, payload = block.partition(BLANK_LINE)
        return {"http_header": header.decode("latin-1"), "payload": payload}
    return {"payload": block}


def _is_header_filter(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _is_header_filter(predicate.child)
    is_supported = type(predicate) in _COMPARISONS or isinstance(predicate, _NULL_TESTS)
    return is_supported and ".".join(predicate.attribute) in (*FIELDS, "content_length")


def _evaluate_filter(predicate: api.Filter, row: Mapping[str, object]) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic: a comparison with null returns None."""
    if isinstance(predicate, api.Not):
        result = _evaluate_filter(predicate.child, row)
        return None if result is None else not result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    if isinstance(predicate, _NULL_TESTS):
        return (value is None) == isinstance(predicate, api.IsNull)
    if value is None or predicate.value is None:
        return None
    return _COMPARISONS[type(predicate)](value, predicate.value)


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    names: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes to a hidden staging directory and commits only files from successful task attempts."""

    def __init__(self, options: Mapping[str, str]):
        self._uri = options["path"]
        self._gzip_level = int(options.get("gzip_level", 1))
        self._file_bytes = int(options.get("file_bytes", FILE_BYTES))
        self._staging = f"_staging-{uuid.uuid4().hex}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        records = (self._encode(row) for batch in iterator for row in batch.to_pylist())
        filenames = []
        for first_record in records:
            filesystem.create_dir(f"{root}/{self._staging}")
            filename = f"part-{uuid.uuid4().hex}{_SUFFIXES[self._gzip_level > 0]}"
            self._fill(
                filesystem,
                f"{root}/{self._staging}/{filename}",
                chain([first_record], records),
            )
            filenames += filename + _OFFSETS_SUFFIX, filename
        return WarcCommitMessage(filenames)

    def _encode(self, row: Mapping[str, object]) -> bytes:
        block = row.get("payload") or b""
        if row.get("http_header") is not None:
            block = row["http_header"].encode("latin-1", "replace") + BLANK_LINE + block
        fields = [(name, row.get(column)) for column, name in FIELDS.items()]
        record = format_record(chain(fields, row.get("headers") or ()), block)
        return gzip_member(record, self._gzip_level) if self._gzip_level else record

    def _fill(
        self, filesystem: fs.FileSystem, path: str, records: Iterator[bytes]
    ) -> None:
        offsets, bytes_written = [0], 0
        with filesystem.open_output_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            for record in records:
                if bytes_written >= offsets[-1] + _OFFSET_SPACING:
                    offsets.append(bytes_written)
                bytes_written += file.write(record)
                if bytes_written >= self._file_bytes:
                    break
        with filesystem.open_output_stream(path + _OFFSETS_SUFFIX) as index_file:
            index_file.write("\n".join(map(str, offsets)).encode())

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        filesystem.create_dir(root)
        for filename in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{root}/{self._staging}/{filename}", f"{root}/{filename}")
        self.abort(messages)

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        """Delete this write's staging directory, including any files left by failed attempts."""
        filesystem, root = fs.FileSystem.from_uri(self._uri)
        if (
            filesystem.get_file_info(f"{root}/{self._staging}").type
            == fs.FileType.Directory
        ):
            filesystem.delete_dir(f"{root}/{self._staging}")
