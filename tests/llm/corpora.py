"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu an el ir os um".split()

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row_key",
    "_record",
    "_statistics",
    "_score",
    "_leaks",
    "count",
    "length",
    "score",
)


def words(
    seed: object, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(
    seed: object, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(words(seed, num_words, syllables))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "x"),
    (5, "😀 İstanbul ß   é 漢字 \x00 <|endoftext|>"),
    (6, generate_text("twice", 120)),
    (6, generate_text("twice", 120)),
    (7, generate_text("one id", 90)),
    (7, generate_text("two texts", 90)),
    (None, generate_text("no id", 100)),
    (None, None),
    (-8, "a" * 3000),
    (2**62, generate_text("very long", 60_000)),
]


def make_dataframe(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    row_type = pa.struct({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_struct_array(pa.array(list(rows), row_type))
    return spark.createDataFrame(table).repartition(num_partitions)


def make_corpus(
    spark: SparkSession, texts: Iterable[str | None], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_dataframe(spark, enumerate(texts), num_partitions)


def make_edge_case_corpus(spark: SparkSession) -> DataFrame:
    """Build a corpus with nulls, empty and very long texts, duplicate IDs and rows, and
    conflicting column names.
    """
    return make_dataframe(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return sorted(df.toArrow().to_pylist(), key=lambda row: row["doc_id"])


def collect_edge_case_results(df: DataFrame, *overwritten_columns: str) -> list[dict]:
    """Collect a result computed on the edge-case corpus, asserting that the input is preserved."""
    rows = df.toArrow().to_pylist()
    assert len(df.columns) == len(set(df.columns))
    assert sorted(repr((row["doc_id"], row["text"])) for row in rows) == sorted(
        map(repr, EDGE_CASE_ROWS)
    )
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_columns
    )
    return rows
