"""Load the processed facts into the published star schema, enforcing key constraints."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from larder.errors import DataQualityError
from larder.functions.choices import case_when
from larder.operators.cleaning import derive_metrics
from larder.operators.frames import create_literal_df, require_columns
from larder.plans.etl import star_schema
from larder.plans.etl.calendar import build_date_dimension
from larder.plans.etl.star_schema import CALENDAR, FACTS, Fact
from larder.runtime import map_concurrently, run_concurrently
from larder.schema import FEEDS, MASTERS
from larder.sources import Dataset, Output, Releases
from larder.sources.periods import MONTH_COLUMN, fact_day, month_key

# Sequences load concurrently, and the facts within each load in order, because shipments have a
# foreign key to the published orders.
LOAD_SEQUENCES = (
    (star_schema.SALES,),
    (star_schema.INVENTORY,),
    (star_schema.ORDERS, star_schema.SHIPMENTS),
    (star_schema.LOT_COUNTS,),
)

DATABASE_BATCH_ROWS = 5000


def with_reject_reason(
    df: DataFrame, fact: Fact, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add ``reject_reason``: the first key constraint a row violates, or null if it is valid."""
    reasons = [(col(fact.feed.key).isNull(), f"null {fact.feed.key}")]
    joined_df = df
    for key in fact.foreign_keys:
        value = col(key.column)
        parent_key = col(f"_parent_{key.column}")
        parent_keys_df = parents[key.parent].select(
            value.alias(f"_parent_{key.column}")
        )
        joined_df = joined_df.join(parent_keys_df, value == parent_key, "left")
        if not key.nullable:
            reasons.append((value.isNull(), f"null {key.column}"))
        reasons.append(
            (value.isNotNull() & parent_key.isNull(), f"unknown {key.column}")
        )
    return joined_df.select(*df.columns, case_when(reasons).alias("reject_reason"))


def _load_fact(
    draft: Output,
    fact: Fact,
    df: DataFrame,
    parents: Mapping[str, DataFrame],
    late_metrics: bool,
) -> tuple[DataFrame, dict[str, int]]:
    """Write valid and rejected rows in one pass, then move each partition to its own table."""
    is_rejected = isnotnull("reject_reason")
    unpublished_columns = [name for name in df.columns if name not in fact.columns]
    flagged_df = with_reject_reason(df, fact, parents).withColumns(
        {
            **{name: when(is_rejected, col(name)) for name in unpublished_columns},
            "is_rejected": is_rejected,
            MONTH_COLUMN: when(is_rejected, 0).otherwise(
                month_key(fact_day(fact.feed))
            ),
        }
    )
    add_metrics = partial(derive_metrics, feed=fact.feed) if late_metrics else None
    # There is no index, so sort files by the first foreign key to let filters on it skip most pages.
    staging_dir = f"_judged/{fact.name}"
    sort_key = fact.foreign_keys[0].column
    draft.write_partitioned(
        staging_dir, flagged_df, ["is_rejected", MONTH_COLUMN], sort_key, add_metrics
    )

    def promote_partition(
        table: str, partition_value: str, columns: Sequence[str]
    ) -> DataFrame:
        if draft.storage.exists(
            path := draft.path(staging_dir, f"is_rejected={partition_value}")
        ):
            draft.storage.move(path, draft.path(table))
        else:
            draft.overwrite(
                f"{table}/{MONTH_COLUMN}=0", flagged_df.select(*columns).limit(0)
            )
        return draft.declare(table, flagged_df.select(*columns, MONTH_COLUMN).schema)

    loaded_df = promote_partition(fact.name, "false", fact.columns)
    rejected_df = promote_partition(
        f"rejected/{fact.name}", "true", [*df.columns, "reject_reason"]
    )
    counts = run_concurrently(draft.spark, loaded_df.count, rejected_df.count)
    return loaded_df, dict(zip(["rows_loaded", "rows_rejected"], counts))


def publish(
    releases: Releases,
    dimensions: Mapping[str, DataFrame],
    facts: Mapping[Fact, DataFrame],
    late_metrics: bool = False,
) -> dict[str, dict[str, int]]:
    """Publish a new release of all ten tables and return loaded and rejected row counts for each.

    Rejected rows are written to ``rejected/<table>`` with their reason. Readers continue to see the
    previous release until every table is written and has passed its data quality checks.

    With ``late_metrics``, metrics are derived at write time instead of being carried through every
    shuffle. Use it only for facts cleaned on the fly, as it would overwrite stored metrics.
    """
    spark = dimensions[CALENDAR].sparkSession
    for fact, df in facts.items():
        require_columns(df.columns, fact.columns, fact.name)
    is_empty = map_concurrently(
        spark, lambda name: dimensions[name].isEmpty(), dimensions
    )
    if empty_tables := [name for name in dimensions if is_empty[name]]:
        raise DataQualityError(
            f"cannot publish with empty dimensions: {', '.join(empty_tables)}"
        )

    counts = {}

    def load_dimension(draft: Output, name: str) -> None:
        loaded_df = draft.overwrite(name, dimensions[name])
        counts[name] = {"rows_loaded": loaded_df.count(), "rows_rejected": 0}

    def load_facts(draft: Output, sequence: Sequence[Fact]) -> None:
        parents = dict(dimensions)
        for fact in sequence:
            parents[fact.name], counts[fact.name] = _load_fact(
                draft, fact, facts[fact], parents, late_metrics
            )

    with releases.draft() as draft:
        run_concurrently(
            spark,
            *(partial(load_facts, draft, sequence) for sequence in LOAD_SEQUENCES),
            *(partial(load_dimension, draft, name) for name in dimensions),
        )
        required_tables = [fact.name for fact in FACTS if not fact.may_be_empty]
        if empty_tables := [
            name for name in required_tables if not counts[name]["rows_loaded"]
        ]:
            raise DataQualityError(
                f"no row could be published to: {', '.join(empty_tables)}"
            )
    return dict(sorted(counts.items()))


def star_schema_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    processed_dir: str | None = None,
) -> DataFrame:
    """Replace the published star schema, rejecting rows with key violations, and return row counts.

    To avoid mixing stale and fresh data, facts are either all read from processed tables or all
    cleaned on the fly. If ``processed_dir`` is set or any fact is in ``<data_dir>/processed``, all
    five must be there. The output is partitioned by month; read it with
    ``Releases(spark, output_dir)``.
    """
    data = Dataset(spark, data_dir, processed_dir)
    data.require(*MASTERS, *FEEDS)
    from_processed = bool(processed_dir) or any(map(data.is_processed, FEEDS))
    read_fact = data.processed if from_processed else data.fact
    facts = map_concurrently(spark, lambda fact: read_fact(fact.feed), FACTS)
    masters = map_concurrently(spark, data.table, MASTERS)
    dimensions = {table.name: df for table, df in masters.items()}
    dimensions[CALENDAR] = build_date_dimension(spark)

    output = Output(spark, "star_schema_publish", output_dir)
    releases = Releases(spark, output.folder)
    counts = publish(releases, dimensions, facts, late_metrics=not from_processed)
    output.report(
        facts_from=data.processed_dir if from_processed else data_dir, **counts
    )
    return create_literal_df(
        spark, [{"table_name": name, **row} for name, row in counts.items()]
    )


def database_export(
    spark: SparkSession, published_dir: str, jdbc_url: str, connections: int = 8
) -> DataFrame:
    """Export the current star schema release to a relational database for BI tools.

    Parent tables are written before the facts that reference them. Tables are overwritten one at a
    time, so unlike a release the export is not atomic, and it cannot replace tables that enforce
    foreign keys. The database's JDBC driver must be on the classpath.
    """
    names = [CALENDAR, *(table.name for table in (*MASTERS, *FACTS))]
    tables = Releases(spark, published_dir).read_all(names)
    options = {"batchsize": str(DATABASE_BATCH_ROWS), "numPartitions": str(connections)}
    for name, df in tables.items():
        df.write.jdbc(jdbc_url, name, mode="overwrite", properties=options)
    counts = [
        {"table_name": name, "rows_exported": df.count()} for name, df in tables.items()
    ]
    return create_literal_df(spark, counts)
