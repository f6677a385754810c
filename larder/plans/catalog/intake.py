"""Incrementally ingest new products from fetched catalog pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from larder.functions.text import strip
from larder.operators.documents import explode_elements, parse_lists
from larder.operators.frames import first_row_per_key
from larder.operators.ordering import with_row_number
from larder.runtime import checkpoint, run_concurrently
from larder.schema import CATALOG_PAGES, PRODUCT_FILES, to_ddl
from larder.sources import Dataset, Output

TARGET_PRODUCTS = 500

_FETCH_ORDER = ["page_no", "position"]


def find_new_products(pages: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Return the first occurrence of each barcode in the parsed ``pages`` that has no stored file.

    ``file_name`` and ``body`` define the file to write, which includes all of the product's fields.
    """
    products = explode_elements(pages, "code string, product_name string").select(
        strip("fields.code").alias("barcode"),
        *_FETCH_ORDER,
        "fields.product_name",
        "json",
    )
    files = products.filter("barcode IS NOT NULL").selectExpr(
        "*", "barcode || '.json' AS file_name"
    )
    return (
        first_row_per_key(files, ["file_name"], *_FETCH_ORDER)
        .join(
            stored_files.selectExpr("file_name", "true AS is_stored"),
            "file_name",
            "left",
        )
        .filter("is_stored IS NULL")
        .withColumn("body", concat(lit('{"product": '), "json", lit("}")))
        .drop("is_stored", "json")
    )


class ProductStore:
    """Append-only table of product files, seeded from the input dataset."""

    def __init__(self, output: Output, dataset: Dataset):
        self._spark = output.spark
        self._path = output.path(PRODUCT_FILES.name)
        seed_marker = output.path(PRODUCT_FILES.name, "_SEEDED")
        if not output.storage.exists(seed_marker):
            seed_files = dataset.product_files
            # An interrupted first run may have already copied some files.
            if output.storage.exists(self._path):
                seed_files = seed_files.join(self.files(), "file_name", "left_anti")
            self.append(seed_files)
            output.storage.write_text(seed_marker, "")

    def files(self) -> DataFrame:
        return self._spark.read.schema(to_ddl(PRODUCT_FILES.columns)).parquet(
            self._path
        )

    def append(self, files: DataFrame) -> None:
        files.select(*PRODUCT_FILES.columns).write.mode("append").parquet(self._path)


def catalog_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new products from the fetched pages to the product store and return them.

    Existing barcodes are never overwritten, so rerunning an interrupted job writes only the missing
    products. Pages without a parseable product list are counted and listed in ``unreadable_pages``.
    """
    dataset = Dataset(spark, data_dir)
    dataset.require(CATALOG_PAGES, PRODUCT_FILES)
    output = Output(spark, "catalog_ingest", output_dir)
    pages = parse_lists(dataset.table(CATALOG_PAGES), "products")
    unreadable = pages.filter("elements IS NULL").select("page_no").distinct()

    def append_new_products() -> DataFrame:
        store = ProductStore(output, dataset)
        # Checkpoint first, because the append modifies the table this result is derived from.
        products = checkpoint(find_new_products(pages, store.files()))
        store.append(products)
        return products

    saved, unreadable_count = run_concurrently(
        spark,
        append_new_products,
        lambda: output.overwrite("unreadable_pages", unreadable).count(),
    )
    output.report(products_saved=saved.count(), unreadable_pages=unreadable_count)
    return saved.select("barcode", *_FETCH_ORDER, "product_name")


def catalog_ingest_to_target(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: int = TARGET_PRODUCTS,
) -> DataFrame:
    """Ingest up to ``target`` new products in fetch order; stop at an unreadable or empty page."""
    dataset = Dataset(spark, data_dir)
    dataset.require(CATALOG_PAGES, PRODUCT_FILES)
    output = Output(spark, "catalog_ingest_to_target", output_dir)
    pages = parse_lists(dataset.table(CATALOG_PAGES), "products")
    failures = pages.filter("nvl(array_size(elements), 0) = 0").selectExpr(
        "page_no", "if(elements IS NULL, 'unreadable', 'empty') AS problem"
    )
    store, first_failure = run_concurrently(
        spark, lambda: ProductStore(output, dataset), failures.orderBy("page_no").first
    )
    if first_failure:
        pages = pages.filter(col("page_no") < first_failure.page_no)

    new_products = (
        find_new_products(pages, store.files()).orderBy(*_FETCH_ORDER).limit(target)
    )
    saved = with_row_number(new_products, _FETCH_ORDER, "saved_no")
    saved_count, _ = run_concurrently(spark, saved.count, lambda: store.append(saved))

    if saved_count == target:
        stop_reason = "target reached"
    elif first_failure:
        stop_reason = f"page {first_failure.page_no} is {first_failure.problem}"
    else:
        stop_reason = "no more pages"
    output.report(products_saved=saved_count, stopped_because=stop_reason)
    return saved.selectExpr("barcode", "int(saved_no) AS saved_no", *_FETCH_ORDER)
