"""Reference implementations of the jobs in plain SQL, runnable on DuckDB.

The ``.sql`` file next to a job defines its expected output as simply as possible, ignoring
scalability, and the tests assert that both return the same rows. Each file declares the other
definitions it depends on in a ``-- uses:`` line.
"""

import re
from collections.abc import Sequence
from pathlib import Path

from larder.functions.parsing import NULL_MARKERS
from larder.schema import BIGINT, DATE, FEEDS, INT, LINE_NO, TEXT, Feed

PACKAGE_DIR = Path(__file__).parent

PARSE_TEXT_SQL = "CASE WHEN {column} NOT IN {markers} THEN {column} END"
PARSE_DATE_SQL = r"""CASE WHEN regexp_full_match({column}, ' *\d\d\d\d-\d\d-\d\d *')
    AND trim({column}) >= '0001' THEN try_cast(trim({column}) AS date) END"""
PARSE_NUMBER_SQL = r"""CASE WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    THEN try_cast(try_cast(trim({column}) AS {rounded}) AS {data_type}) END"""


def _build_typed_feed_sql(feed: Feed) -> str:
    columns = [LINE_NO]
    for name, data_type in feed.columns.items():
        template = {TEXT: PARSE_TEXT_SQL, DATE: PARSE_DATE_SQL}.get(
            data_type, PARSE_NUMBER_SQL
        )
        rounding_type = "decimal(38,0)" if data_type in (INT, BIGINT) else data_type
        parse_expr = template.format(
            column=f"raw.{name}",
            markers=NULL_MARKERS,
            rounded=rounding_type,
            data_type=data_type,
        )
        columns.append(f"{parse_expr} AS {name}")
    return "SELECT " + ",\n  ".join(columns) + f"\nFROM {feed.name} raw"


def _load_statement(name: str, search_dirs: Sequence[Path]) -> str:
    for feed in FEEDS:
        if name == f"typed_{feed.name}":
            return _build_typed_feed_sql(feed)
    for directory in search_dirs:
        for path in directory.rglob(f"{name}.sql"):
            return path.read_text(encoding="utf-8").strip()
    raise KeyError(f"no SQL definition is called {name}")


def resolve_sql_definition(name: str, *extra_dirs: Path) -> str:
    """Return a definition as one query over the input tables, with its dependencies as CTEs."""
    statements: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in statements:
            sql = _load_statement(cte_name, [PACKAGE_DIR, *extra_dirs])
            for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
                for dependency in dependencies.split(", "):
                    add_cte(dependency)
            statements[cte_name] = sql

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
