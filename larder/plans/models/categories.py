"""Predict a category from name and brand for products with no keyword match."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    collect_set,
    concat_ws,
    expr,
    get,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    when,
)

from larder.plans.catalog.master import read_catalog
from larder.rules import UNMAPPED_CATEGORY
from larder.runtime import checkpoint
from larder.schema import INT, TEXT
from larder.sources import Dataset, Output

# Number of feature hashing buckets. Keeps the model size fixed regardless of vocabulary size.
WORD_HASH_BUCKETS = 2**18

# Additive smoothing pseudocount per bucket. Kept small because most buckets are empty.
SMOOTHING = 0.01


def predict_categories(
    catalog: DataFrame, hash_buckets: int = WORD_HASH_BUCKETS
) -> DataFrame:
    """Return each product's ``role`` and ``predicted_category``, using bag-of-words naive Bayes.

    Mapped products with a barcode ending in 0 or 5 form the ``test`` set; the rest form ``train``.
    """
    role = (
        when(col("category") == UNMAPPED_CATEGORY, "unmapped")
        .when(expr("right(barcode, 1) IN ('0', '5')"), "test")
        .otherwise("train")
    )
    text = lower(concat_ws(" ", "product_name", "brand"))
    words = array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0))
    output_columns = ["product_id", "role", "category"]
    products = HashingTF(
        inputCol="words", outputCol="features", numFeatures=hash_buckets
    ).transform(
        checkpoint(
            catalog.withColumns({"role": role, "words": words}).select(
                *output_columns, "words"
            )
        )
    )

    training = products.filter("role = 'train'")
    # Safe to collect: there are at most four business categories.
    (categories,) = training.agg(sort_array(collect_set("category"))).first()
    if not categories:
        return products.select(
            *output_columns, lit(None).cast(TEXT).alias("predicted_category")
        )
    category_array = lit(categories)
    labelled = training.withColumn(
        "label", array_position(category_array, col("category")) - 1
    )
    model = NaiveBayes(smoothing=SMOOTHING).fit(labelled)
    predicted = get(category_array, col("prediction").cast(INT))
    return model.transform(products).select(
        *output_columns, predicted.alias("predicted_category")
    )


def catalog_category_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    hash_buckets: int = WORD_HASH_BUCKETS,
) -> DataFrame:
    """Predict a category for every catalog product and report test set accuracy."""
    predictions = predict_categories(
        read_catalog(Dataset(spark, data_dir)), hash_buckets
    )
    metrics = predictions.filter("role = 'test'").selectExpr(
        "count(*) AS test_rows",
        "avg(int(predicted_category <=> category)) AS test_accuracy",
    )
    Output(spark, "catalog_category_model", output_dir).report(
        **metrics.first().asDict()
    )
    return predictions
