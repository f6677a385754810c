"""Train a quality classifier on labelled documents and use it to score and filter a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from larder.llm.documents import unused_column_name
from larder.llm.rule_ensemble import RuleEnsemble
from larder.llm.text_statistics import STATISTICS, text_statistics

QUALITY_THRESHOLD = 0.3


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 30_000,
    trees: int = 30,
    depth: int = 3,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit rules over text statistics to the ``doc_id`` and ``quality`` (0 or 1) of ``labels``.

    Training uses at most ``max_training_rows`` labelled documents, sampled by a hash of their id.
    Labels that are null or match no document are ignored, and rows are deduplicated. A document
    with both labels counts towards both classes. Without any labels, every text scores 0.5.
    """
    sample_key = xxhash64("doc_id")
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .select("doc_id", col("quality").cast("double"))
        .distinct()
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(sample_key, "quality")
        .limit(max_training_rows)
    )
    examples = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", text_statistics("text").alias("statistics"))
        .select("doc_id", "quality", "statistics.*")
        .distinct()
        .orderBy(sample_key, "quality", *STATISTICS)
        .limit(max_training_rows)
        .toArrow()
    )
    features = {name: examples[name].to_numpy() for name in STATISTICS}
    return RuleEnsemble.fit(
        features, examples["quality"].to_numpy(), trees, depth, penalty
    )


def score_quality(
    documents: DataFrame, rules: RuleEnsemble, output_col: str = "score"
) -> DataFrame:
    """Add the probability that each text is high quality. Null is scored as an empty text.

    The score depends only on the text, so identical texts score the same regardless of id.
    """
    statistics_col = unused_column_name(documents, "_statistics")
    return (
        documents.withColumn(statistics_col, text_statistics("text"))
        .withColumn(output_col, rules.probability(col(statistics_col)))
        .drop(statistics_col)
    )


def drop_low_quality(
    documents: DataFrame, rules: RuleEnsemble, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    score_col = unused_column_name(documents, "_score")
    return (
        score_quality(documents, rules, score_col)
        .filter(col(score_col) >= threshold)
        .drop(score_col)
    )
