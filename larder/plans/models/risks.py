"""Risk models for late deliveries and warehouse stockouts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, date_sub, expr, lit, unix_date

from larder.functions.dates import date_literal
from larder.functions.freight import classify_lane
from larder.operators.frames import collect_date_literal
from larder.plans.inventory.records import read_stock_days
from larder.plans.models.classification import (
    HASHED_FEATURES,
    Predictions,
    area_under_roc,
    predict_probability,
)
from larder.runtime import checkpoint
from larder.schema import LINE_NO, PAIR_KEY
from larder.sources import Dataset, Output

# Models are trained on data available before this date and evaluated on data from this date on.
HOLDOUT_START = date(2026, 7, 1)

STOCKOUT_HORIZON_DAYS = 7

# Features available at dispatch time.
SHIPMENT_FEATURES = {
    "supplier": "supplier_id",
    "tier": "performance_tier",
    "lane": "lane",
    "month": "string(month(shipment_date))",
    "planned_weeks": "least(greatest(datediff(expected_delivery_date, shipment_date), 0), 28) / 7",
}

# Features available for a product-warehouse pair at the end of each day.
STOCK_FEATURES = {
    "cover_band": "string(cover_band)",
    "cover_and_trend": "concat(cover_band, ' ', floor(2 * log2((mean_stock + 1) / (stock + 1D))))",
    "short_today": "double(is_short)",
    "short_lately": "short_lately",
    "short_ever": "4 * sqrt(short_ever)",
    "demand_level": "ln(mean_demand + 1) / 3",
}


def predict_late_deliveries(
    shipments: DataFrame,
    suppliers: DataFrame,
    warehouses: DataFrame,
    holdout_start: date = HOLDOUT_START,
    hashed_features: int = HASHED_FEATURES,
) -> Predictions:
    """Predict ``late_probability`` for holdout shipments, training on earlier deliveries."""
    date_columns = ["shipment_date", "actual_delivery_date"]
    examples = checkpoint(
        shipments.filter("actual_delivery_date >= shipment_date")
        .filter("expected_delivery_date IS NOT NULL")
        .join(suppliers, "supplier_id", "left")
        .join(warehouses, "warehouse_id", "left")
        .withColumn("lane", classify_lane("supplier_region", "region"))
        .selectExpr(
            LINE_NO,
            "shipment_id",
            *date_columns,
            "int(actual_delivery_date > expected_delivery_date) AS late",
            *(
                f"{expression} AS {name}"
                for name, expression in SHIPMENT_FEATURES.items()
            ),
        )
    )
    split_date = date_literal(holdout_start)
    return predict_probability(
        examples.filter(col("actual_delivery_date") < split_date),
        examples.filter(col("shipment_date") >= split_date).drop(*date_columns),
        list(SHIPMENT_FEATURES),
        "late",
        "late_probability",
        hashed_features,
    )


def predict_stockouts(
    stock_days: DataFrame,
    holdout_start: date = HOLDOUT_START,
    hashed_features: int = HASHED_FEATURES,
) -> Predictions:
    """Predict the ``risk`` of a stockout in the next seven days for each holdout stock record.

    Training ends a week before the holdout to prevent label leakage. Scoring ends a week before
    the end of the data so that every label covers a full seven days.
    """
    pair_window = Window.partitionBy(*PAIR_KEY).orderBy(unix_date("date"))
    lookback = pair_window.rangeBetween(-13, 0)
    lookahead = pair_window.rangeBetween(1, STOCKOUT_HORIZON_DAYS)
    history = stock_days.selectExpr(
        "*", "closing_stock AS stock", "int(stockout_units > 0) AS is_short"
    ).withColumns(
        {
            "mean_demand": avg("demand_units").over(lookback),
            "mean_stock": avg("stock").over(lookback),
            "short_lately": avg("is_short").over(lookback),
            "short_ever": avg("is_short").over(pair_window),
            "stockout_next_week": coalesce(F.max("is_short").over(lookahead), lit(0)),
        }
    )
    cover_band = expr("least(floor(3 * log2(1 + stock / (mean_demand + 0.1))), 20)")
    examples = checkpoint(
        history.withColumn("cover_band", cover_band).selectExpr(
            *PAIR_KEY,
            "date",
            "stockout_next_week",
            *(f"{expression} AS {name}" for name, expression in STOCK_FEATURES.items()),
        )
    )
    day = col("date")
    last_labelled_date = date_sub(
        collect_date_literal(examples, F.max("date")), STOCKOUT_HORIZON_DAYS
    )
    return predict_probability(
        examples.filter(
            day < date_literal(holdout_start - timedelta(STOCKOUT_HORIZON_DAYS))
        ),
        examples.filter(day.between(date_literal(holdout_start), last_labelled_date)),
        list(STOCK_FEATURES),
        "stockout_next_week",
        "risk",
        hashed_features,
    )


def _report_model_metrics(
    output: Output, predictions: Predictions, label_col: str, probability_col: str
) -> DataFrame:
    output.report(
        held_out_auc=area_under_roc(predictions.rows, label_col, probability_col),
        iterations=predictions.iterations,
        converged=predictions.converged,
    )
    return predictions.rows


def late_delivery_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
    hashed_features: int = HASHED_FEATURES,
) -> DataFrame:
    """Train a late delivery classifier on past deliveries and report its holdout AUC."""
    data = Dataset(spark, data_dir)
    output = Output(spark, "late_delivery_model", output_dir)
    predictions = predict_late_deliveries(
        data.shipments, data.suppliers, data.warehouses, holdout_start, hashed_features
    )
    return _report_model_metrics(output, predictions, "late", "late_probability")


def stockout_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holdout_start: date = HOLDOUT_START,
    hashed_features: int = HASHED_FEATURES,
) -> DataFrame:
    """Predict seven-day stockout risk per product and warehouse and report the holdout AUC."""
    data = Dataset(spark, data_dir)
    output = Output(spark, "stockout_risk_model", output_dir)
    predictions = predict_stockouts(
        read_stock_days(data), holdout_start, hashed_features
    )
    return _report_model_metrics(output, predictions, "stockout_next_week", "risk")
