"""Build the product master from the catalog, upsert it into the stored master, and validate it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, struct, when

from larder.operators.frames import count_by, first_row_per_key
from larder.plans.catalog.files import STATUSES, interpret, scan_files
from larder.runtime import checkpoint
from larder.schema import PRODUCTS
from larder.sources import Dataset, Output, Releases

# Attributes sourced from the catalog, which does not provide cost, price or shelf life.
CATALOG_ATTRIBUTES = (
    "barcode",
    "product_name",
    "brand",
    "category",
    "unit_size",
    "unit_of_measure",
    "countries",
    "packaging",
)


def build_master(scanned_files: DataFrame) -> DataFrame:
    """Build one product row per barcode, using the first valid file by name."""
    valid_files = scanned_files.filter("status = 'ok'")
    return (
        interpret(first_row_per_key(valid_files, ["barcode"], "file_name"))
        .withColumnRenamed("brands", "brand")
        .selectExpr("concat('P', barcode) AS product_id", *CATALOG_ATTRIBUTES)
        .fillna("Unknown", ["brand", "countries", "packaging"])
    )


def read_catalog(dataset: Dataset) -> DataFrame:
    return build_master(scan_files(dataset.product_files))


def merge_catalog(master: DataFrame, catalog: DataFrame) -> DataFrame:
    """Upsert catalog attributes into the master and record the merge ``action`` per product."""
    existing = master.withColumn("stored", struct(*CATALOG_ATTRIBUTES))
    incoming = catalog.select("product_id", struct(*CATALOG_ATTRIBUTES).alias("fresh"))
    action = (
        when(isnull("stored"), "inserted")
        .when(col("fresh") != col("stored"), "updated")
        .otherwise("unchanged")
    )
    return (
        existing.join(incoming, "product_id", "full")
        .withColumns(
            {name: coalesce("fresh", "stored")[name] for name in CATALOG_ATTRIBUTES}
        )
        .select(*PRODUCTS.columns, action.alias("action"))
    )


def validate_products(products: DataFrame) -> DataFrame:
    """Add a ``verdict`` column containing ``valid`` or the first failed validation rule.

    Among products with the same barcode, including null, all but the lowest id are duplicates.
    """
    canonical_ids = products.groupBy(col("barcode").alias("shared_barcode")).agg(
        F.min("product_id").alias("original_id")
    )
    validation_status = expr(
        """CASE WHEN product_id <> original_id THEN 'duplicate_barcode'
                WHEN product_name IS NULL THEN 'no_name'
                WHEN (unit_cost > 0 AND selling_price > 0) IS NOT TRUE THEN 'bad_cost_or_price'
                WHEN selling_price <= unit_cost THEN 'no_margin'
                ELSE 'valid' END"""
    )
    return products.join(canonical_ids, expr("barcode <=> shared_barcode")).select(
        *products.columns, validation_status.alias("verdict")
    )


def product_master_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write one cleaned, categorised row per barcode from the saved catalog files.

    Files that are unreadable or lack a product name are skipped and counted. The table is not
    written if there are no valid files.
    """
    scanned_files = checkpoint(
        scan_files(Dataset(spark, data_dir).product_files).drop("body")
    )
    status_counts = count_by(scanned_files, "status", STATUSES)
    master = build_master(scanned_files)

    output = Output(spark, "product_master_build", output_dir)
    if status_counts["ok"]:
        master = output.overwrite("product_master", master)
    output.report(**status_counts)
    return master


def product_master_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the rebuilt catalog into the stored product master, preserving prices and costs.

    The stored master is seeded from the input product table. Each merge is written as a new
    release, so a failed or interrupted run leaves the previous master intact.
    """
    dataset = Dataset(spark, data_dir)
    output = Output(spark, "product_master_upsert", output_dir)
    releases = Releases(spark, output.path("merged_product_master"))
    with releases.draft() as draft:
        master = (
            releases.read(PRODUCTS.name) if releases.current() else dataset.products
        )
        merged = checkpoint(merge_catalog(master, read_catalog(dataset)))
        draft.overwrite(PRODUCTS.name, merged.drop("action"))
    return merged


def product_master_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check for duplicate barcodes, missing names and invalid prices, and write valid products."""
    validated = checkpoint(validate_products(Dataset(spark, data_dir).products))
    output = Output(spark, "product_master_validation", output_dir)
    output.overwrite(
        "valid_products", validated.filter("verdict = 'valid'").drop("verdict")
    )
    return validated.select("product_id", "barcode", "verdict")
