"""Streaming jobs that track the current state and deliveries of each purchase order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by, struct

from larder.operators.frames import union_all
from larder.schema import LINE_NO, ORDERS, SHIPMENTS
from larder.sources import Output
from larder.streaming.arrivals import Arrivals
from larder.streaming.upserts import (
    CHANGE,
    UpsertTable,
    earliest_lines,
    merge_by_key,
    near_values,
)

_ORDER_COLUMNS = ["po_id", "supplier_id", "order_date", "expected_delivery_date"]
_SHIPMENT_COLUMNS = [
    "shipment_id",
    "po_id",
    "actual_delivery_date",
    "quantity_delivered",
]


def get_latest_orders(orders_df: DataFrame) -> DataFrame:
    """Return the latest record for each order, with its ``versions`` count and ``first_status``."""
    return merge_by_key(
        orders_df.filter("po_id IS NOT NULL"),
        [ORDERS.key],
        max_by(struct(*orders_df.columns), LINE_NO).alias("latest"),
        count("*").alias("versions"),
        min_by("order_status", LINE_NO).alias("first_status"),
    ).select("latest.*", "versions", "first_status", CHANGE)


def upsert_orders(
    spark: SparkSession, arrivals: Arrivals, output_dir: str
) -> DataFrame:
    """Upsert the latest version of each order into the purchase order table.

    Records without an order ID are quarantined: appended exactly once to ``orders_without_id``.
    """
    output = Output(spark, "live_purchase_orders", output_dir)
    table = UpsertTable(spark, output.path(output.job), [ORDERS.key])
    orders_df = arrivals.read(spark, ORDERS)

    quarantine_name = "orders_without_id"
    writer = orders_df.filter("po_id IS NULL").writeStream.format("parquet")
    quarantine_query = arrivals.start(
        writer.option("path", output.path(quarantine_name)), output, quarantine_name
    )

    def upsert_batch(changes_df: DataFrame, batch_id: int) -> None:
        if error := quarantine_query.exception():
            raise error
        table.apply(changes_df, batch_id)

    try:
        arrivals.follow(get_latest_orders(orders_df), output, upsert_batch)
        if not arrivals.every:
            quarantine_query.awaitTermination()
    finally:
        quarantine_query.stop()
    return table.read()


def compute_delivery_changes(batch_df: DataFrame, snapshot_df: DataFrame) -> DataFrame:
    """Compute the delivery inserts, updates and deletes for a batch of orders and shipments.

    ``snapshot_df`` holds all orders and shipments so far, including ``batch_df``. A shipment is
    recomputed only if it or its order is in the batch, and only order IDs near those are scanned.
    """
    snapshot_df = snapshot_df.filter(
        near_values(batch_df.filter("po_id IS NOT NULL"), "po_id")
    )
    is_update = f"{CHANGE} = 'update' AS was_matched"
    new_orders_df = batch_df.filter("is_order").selectExpr("po_id", is_update)
    new_shipments_df = batch_df.filter("NOT is_order").selectExpr(
        *_SHIPMENT_COLUMNS, is_update
    )
    related_shipments_df = (
        snapshot_df.filter("NOT is_order")
        .select(*_SHIPMENT_COLUMNS)
        .join(new_orders_df, "po_id")
    )
    affected_shipments_df = (
        union_all([new_shipments_df, related_shipments_df])
        .groupBy(*_SHIPMENT_COLUMNS)
        .agg(F.max("was_matched").alias("was_matched"))
    )
    orders_df = snapshot_df.filter("is_order").select(*_ORDER_COLUMNS, "is_order")
    days_late = "datediff(actual_delivery_date, expected_delivery_date)"
    return (
        affected_shipments_df.join(orders_df, "po_id", "left")
        .selectExpr(
            "shipment_id",
            "po_id",
            "supplier_id",
            "order_date",
            "actual_delivery_date",
            "quantity_delivered",
            "datediff(actual_delivery_date, order_date) AS lead_days",
            f"if({days_late} < 0, 0, {days_late}) AS delay_days",
            f"""CASE WHEN is_order AND actual_delivery_date IS NOT NULL
                     THEN if(was_matched, 'update', 'insert')
                     WHEN was_matched THEN 'delete' END AS {CHANGE}""",
        )
        .filter(f"{CHANGE} IS NOT NULL")
    )


def track_order_deliveries(
    spark: SparkSession, arrivals: Arrivals, output_dir: str
) -> DataFrame:
    """Join the order and shipment streams to maintain each delivery's lead time and delay.

    Either side may arrive first, or be superseded later by a record with a lower line number. A
    stream-stream join cannot retract a match, so both sides are stored and joined to each batch.
    """
    output = Output(spark, "live_order_deliveries", output_dir)
    document_key = ["is_order", "document_id"]
    documents = UpsertTable(
        spark,
        output.path("orders_and_shipments"),
        document_key,
        sorted_by=["is_order", "po_id"],
    )
    deliveries = UpsertTable(spark, output.path(output.job), [SHIPMENTS.key])

    def update_deliveries(changes_df: DataFrame, batch_id: int) -> None:
        batch_df = documents.apply(changes_df, batch_id)
        deliveries.apply(
            compute_delivery_changes(batch_df, documents.read(before=batch_id + 1)),
            batch_id,
        )

    documents_df = union_all(
        arrivals.read(spark, feed).selectExpr(
            LINE_NO,
            f"{feed is ORDERS} AS is_order",
            f"{feed.key} AS document_id",
            *columns,
        )
        for feed, columns in ((ORDERS, _ORDER_COLUMNS), (SHIPMENTS, _SHIPMENT_COLUMNS))
    )
    changes_df = earliest_lines(
        documents_df.filter("document_id IS NOT NULL"), document_key
    )
    arrivals.follow(changes_df, output, update_deliveries)
    return deliveries.read()
