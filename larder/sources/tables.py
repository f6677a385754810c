"""Read Parquet, CSV and JSON files with a declared schema."""

import logging
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from posixpath import basename, dirname

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode

from larder.errors import LarderError, MissingInputError
from larder.functions.parsing import build_parse_sql
from larder.operators.cleaning import parse_feed
from larder.operators.frames import normalize_column_name, require_columns, union_all
from larder.operators.ordering import with_row_number
from larder.runtime import tune_partition_sizes
from larder.schema import LINE_NO, TEXT, Feed, Table, to_ddl
from larder.sources.storage import Storage

log = logging.getLogger("larder")

# RFC 4180: quotes are escaped by doubling, quoted values may span lines, and spaces are preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    # Fail on a header that does not match the schema instead of misaligning columns.
    "enforceSchema": "false",
}

# Spark cannot split multiline CSV files. If no value spans lines, this session setting or the
# ``single_line_csv`` option lets multiple tasks read a large file in parallel.
SINGLE_LINE_CSV_KEY = "spark.larder.csv.singleLine"
LARGE_CSV_BYTES = 2**30

_HEADER_READERS = 32


@dataclass(frozen=True)
class Layout:
    """Files that share a physical schema, and their rows conformed to the declared schema."""

    files: Sequence[str]
    rows: DataFrame


def first_existing_path(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return the first path that exists, or raise ``MissingInputError`` listing all paths."""
    path = next(filter(Storage(spark).exists, paths), None)
    if path is None:
        raise MissingInputError(f"no input at any of: {', '.join(map(str, paths))}")
    return path


def read_table(
    spark: SparkSession, path: str, table: Table, required: Iterable[str] | None = None
) -> DataFrame:
    """Read a Parquet or CSV file or directory using the declared schema of ``table``.

    Column names are normalized and matched per file. Types are never inferred: string columns are
    parsed to their declared types. If a file lacks ``required`` columns (by default, all that are
    not optional), raises an error naming the file and every missing column.
    """
    return combine_layouts(read_layouts(spark, path, table), table, required)


def read_layouts(
    spark: SparkSession, path: str, table: Table, single_line_csv: bool = False
) -> list[Layout]:
    """Group the files at a path by schema, reading only CSV headers and Parquet footers.

    Also tunes the session's partition sizes to the input size; see ``tune_partition_sizes``.
    """
    storage = Storage(spark)
    file_sizes = storage.data_files(path)
    if not file_sizes:
        return [Layout([str(path)], spark.createDataFrame([], to_ddl(table.columns)))]
    tune_partition_sizes(spark, sum(file_sizes.values()))
    multiline = (
        not single_line_csv
        and spark.conf.get(SINGLE_LINE_CSV_KEY, "false").lower() != "true"
    )

    def get_layout_key(file: str) -> tuple[str, str]:
        if ".csv" not in basename(file).lower():
            return "parquet", storage.parquet_schema(file)
        if multiline and file_sizes[file] > LARGE_CSV_BYTES:
            log.warning(
                "one task reads %s; if no value spans lines, set single_line_csv", file
            )
        return "csv", storage.first_line(file)

    files_by_layout = defaultdict(list)
    with ThreadPoolExecutor(_HEADER_READERS) as pool:
        for file, layout_key in zip(file_sizes, pool.map(get_layout_key, file_sizes)):
            files_by_layout[layout_key].append(file)

    layouts = []
    for (file_format, _), files in files_by_layout.items():
        reader = spark.read.format(file_format).options(
            **CSV_DIALECT | {"multiLine": multiline}
        )
        reader = reader.schema(reader.load(_escape_glob(files[0])).schema)
        # Loading the directory is cheaper than passing each file, but would miss nested files.
        is_flat = len(set(map(dirname, files))) == 1 and basename(
            files[0]
        ) in storage.names(path)
        if len(files_by_layout) == 1 and is_flat:
            df = reader.load(_escape_glob(path))
        else:
            df = reader.option("basePath", str(path)).load(
                list(map(_escape_glob, files))
            )
        layouts.append(Layout(files, _select_declared_columns(df, table, files[0])))
    return layouts


def combine_layouts(
    layouts: Sequence[Layout], table: Table, required: Iterable[str] | None = None
) -> DataFrame:
    """Union all layouts, filling columns that some files lack with nulls.

    If no file has line numbers, they are assigned by file path, then by position within the file.
    """
    present_cols = [
        name
        for name in table.columns
        if any(name in layout.rows.columns for layout in layouts)
    ]
    if required is None:
        required = [name for name in table.columns if name not in table.optional]
    required = dict.fromkeys([*required, *({LINE_NO} & set(present_cols))])
    for layout in layouts:
        require_columns(
            layout.rows.columns, required, f"{table.name} at {layout.files[0]}"
        )

    if LINE_NO in present_cols or LINE_NO not in table.columns:
        return union_all(layout.rows for layout in layouts).select(present_cols)
    position_sql = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"
    df = union_all(
        layout.rows.selectExpr("*", f"{position_sql} AS _place") for layout in layouts
    )
    return with_row_number(df, ["_place"], LINE_NO).select(LINE_NO, *present_cols)


def read_feed(spark: SparkSession, locations: Sequence[str], feed: Feed) -> DataFrame:
    """Read and parse all records of a feed from the first location that exists."""
    return parse_feed(
        read_table(spark, first_existing_path(spark, locations), feed.raw), feed
    )


def _escape_glob(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def _select_declared_columns(df: DataFrame, table: Table, file: str) -> DataFrame:
    cast_exprs = {}
    for source_name, source_type in df.dtypes:
        name = normalize_column_name(source_name)
        if name in cast_exprs:
            raise LarderError(f"{file} has two columns that both stand for {name}")
        if name in table.columns:
            cast_exprs[name] = _cast_sql(source_name, source_type, table.columns[name])
    return df.selectExpr(*(f"{expr} AS {name}" for name, expr in cast_exprs.items()))


def _cast_sql(source_name: str, source_type: str, target_type: str) -> str:
    column = "`" + source_name.replace("`", "``") + "`"
    if source_type == target_type:
        return column
    if source_type == TEXT:
        return build_parse_sql(column, target_type)
    return f"try_cast({column} AS {target_type})"


def read_json_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` and full ``body`` of each non-empty ``.json`` file in ``folder``."""
    files_df = spark.read.text(str(folder), wholetext=True, pathGlobFilter="*.json")
    # Spark reports URI-encoded file names, where a plus sign is literal, not an encoded space.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return files_df.select(file_name.alias("file_name"), col("value").alias("body"))
