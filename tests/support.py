"""Helpers for building small test datasets and comparing results."""

import io
import json
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from larder import schema
from larder.definitions import resolve_sql_definition

INPUT_TABLES = (
    *(feed.raw for feed in schema.FEEDS),
    *schema.MASTERS,
    schema.PRODUCT_FILES,
    schema.CATALOG_PAGES,
    schema.SERIES_RESPONSES,
)

_ARROW_TYPES = {
    schema.TEXT: pa.string(),
    schema.INT: pa.int32(),
    schema.BIGINT: pa.int64(),
    schema.PRICE: pa.decimal128(12, 2),
    "decimal(5,2)": pa.decimal128(5, 2),
}


def sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def write_tables(
    data_dir: Path, **rows_by_table: Sequence[Mapping[str, object]]
) -> str:
    """Write every input table as Parquet. Omitted tables are empty and omitted columns are null.

    Feed values are stored as strings, and feed line numbers are sequential unless set explicitly.
    """
    data_dir.mkdir(parents=True, exist_ok=True)
    for table in INPUT_TABLES:
        rows = rows_by_table.pop(table.name, [])
        rows = [
            {schema.LINE_NO: line_no, **row}
            for line_no, row in enumerate(rows, start=1)
        ]
        columns = {}
        for name, data_type in table.columns.items():
            string_values = [
                None if row.get(name) is None else str(row[name]) for row in rows
            ]
            columns[name] = pa.array(string_values, pa.string()).cast(
                _ARROW_TYPES[data_type]
            )
        pq.write_table(pa.table(columns), data_dir / f"{table.name}.parquet")
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a statement in DuckDB, with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def run_sql_definition(name: str, data_dir: str) -> list[dict]:
    """Run the named SQL definition and return its rows."""
    return run_sql(resolve_sql_definition(name), data_dir).to_pylist()


def read_stored_table(
    spark: SparkSession, output_dir: Path, table_name: str
) -> DataFrame:
    return spark.read.parquet(str(output_dir / table_name))


def read_job_report(output_dir: Path, job_name: str) -> dict:
    return json.loads((output_dir / "_reports" / f"{job_name}.json").read_text())


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return _sort_rows(
        tuple(row.values()) for row in collect_rows(df.select(*columns or "*"))
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        rounded = (
            round(value, 6) if isinstance(value, float) else value for value in row
        )
        return [(value is not None, value) for value in rounded]

    return sorted(rows, key=sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_tables_equal(
    actual: DataFrame, expected: DataFrame | pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, within a floating-point tolerance."""
    tables = [
        actual.toArrow(),
        expected if isinstance(expected, pa.Table) else expected.toArrow(),
    ]
    actual_schema, expected_schema = (
        [(field.name, field.type) for field in t.schema] for t in tables
    )
    assert actual_schema == expected_schema, set(actual_schema) ^ set(expected_schema)

    actual_rows, expected_rows = (
        list(zip(*(column.to_pylist() for column in t.columns))) for t in tables
    )
    if not ordered:
        actual_rows = _sort_rows(actual_rows)
        expected_rows = _sort_rows(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql_definition(actual: DataFrame, name: str, data_dir: str) -> None:
    assert_tables_equal(actual, run_sql(resolve_sql_definition(name), data_dir))


def assert_counts_near_expected(
    counts: Mapping[object, int], expected: Mapping[object, float]
) -> None:
    """Assert that sampled counts are within five standard deviations, with no unexpected keys."""
    assert all(expected.get(key) for key in counts)
    for key, mean in expected.items():
        assert abs(counts.get(key, 0) - mean) <= 5 * math.sqrt(mean) + 3, key
