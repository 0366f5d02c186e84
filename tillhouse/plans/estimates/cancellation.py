"""Logistic regression model that predicts the probability of order cancellation.

The features have low cardinality, so orders are aggregated by feature combination and the counts are
used as sample weights. Training therefore scans the orders once, regardless of the iteration count.
The fitted coefficients are stored as a single-row table, and scoring is a plain column expression.
"""

from __future__ import annotations

import logging
import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.columns import first_matching_label, is_true
from tillhouse.functions.dates import date_literal
from tillhouse.functions.measures import is_cancelled, is_open, order_count
from tillhouse.functions.money import money_sum
from tillhouse.model.table import BIGINT, DOUBLE, TEXT, Field, Table
from tillhouse.sources.database import Database, Snapshot
from tillhouse.sources.scratch import pin, temporary_pins

log = logging.getLogger(__name__)

TRAIN, TEST, OPEN = "train", "test", "open"

# Account age thresholds for the new-account indicator features: a week, a month and a quarter.
NEW_ACCOUNT_DAYS = (7, 30, 90)
FEATURE_COLUMNS = (
    "log_total",
    "log_total_squared",
    "no_total",
    "nothing_billed",
    "no_customer",
    "log_account_days",
    *(f"account_within_{days}_days" for days in NEW_ACCOUNT_DAYS),
)
# Bin width for log features. Each bin groups values within about 10% of each other.
LOG_STEP = 0.1
# Just enough to keep the coefficients finite when a feature separates the classes perfectly.
REGULARISATION = 1e-4

MODEL = Table(
    "cancellation_model",
    tuple(
        Field(name, DOUBLE, required=True) for name in ("intercept", *FEATURE_COLUMNS)
    ),
)
MODEL_QUALITY = Table(
    "cancellation_model_quality",
    (
        Field("subset", TEXT, required=True),
        Field("orders", BIGINT, required=True),
        Field("cancelled_share", DOUBLE),
        Field("mean_risk", DOUBLE),
        Field("roc_area", DOUBLE),
    ),
    key="subset",
)


def with_features(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the feature columns to the orders. Features are never null and do not use the status."""
    total = F.col("total").cast("double")
    account_age_days = F.datediff("order_date", "signup_date")
    log_total = _binned_log1p(total)
    feature_exprs = (
        log_total,
        log_total * log_total,
        total.isNull(),
        is_true(total <= 0),
        account_age_days.isNull(),
        _binned_log1p(account_age_days),
        *(is_true(account_age_days <= days) for days in NEW_ACCOUNT_DAYS),
    )
    features = {
        name: expr.cast("double")
        for name, expr in zip(FEATURE_COLUMNS, feature_exprs, strict=True)
    }
    signups = customers.select("customer_id", "signup_date")
    return orders.join(signups, "customer_id", "left").withColumns(features)


def subset(test_from: date) -> Column:
    """Label orders as open, train or test. Closed orders are split by date for out-of-time testing."""
    return first_matching_label(
        {OPEN: is_open(), TRAIN: F.col("order_date") < date_literal(test_from)},
        otherwise=TEST,
    )


@temporary_pins()
def train(database: Database, featured: DataFrame, test_from: date) -> None:
    """Fit the model on closed orders before `test_from` and save it with train and test metrics."""
    label = is_cancelled().cast("int").alias("label")
    group_columns = (subset(test_from).alias("subset"), label, *FEATURE_COLUMNS)
    closed_counts = pin(
        featured.filter(~is_open())
        .groupBy(*group_columns)
        .agg(F.count("*").alias("orders"))
    )
    weights = _fit_model(closed_counts.filter(F.col("subset") == TRAIN))
    with database.begin() as txn:
        columns = (F.lit(weight).alias(name) for name, weight in weights.items())
        txn.replace(MODEL, database.spark.range(1, numPartitions=1).select(*columns))
        metrics = txn.replace(
            MODEL_QUALITY,
            _evaluate_model(closed_counts.withColumn("risk", _predict_risk(weights))),
        )
    log.info("cancellation model: %s", metrics.filter(F.col("subset") == TEST).first())


def score_orders(database: Snapshot, featured: DataFrame) -> DataFrame:
    """Add a `risk` column with the cancellation probability predicted by the saved model."""
    return featured.withColumn(
        "risk", _predict_risk(database.read(MODEL).first().asDict())
    )


def estimate_losses(scored_orders: DataFrame) -> DataFrame:
    """Aggregate open orders by status: count, revenue, expected cancellations and expected loss."""
    return (
        scored_orders.filter(is_open())
        .groupBy("status")
        .agg(
            order_count(),
            F.sum("risk").alias("expected_cancellations"),
            money_sum("total").alias("open_revenue"),
            F.sum(F.col("total") * F.col("risk")).alias("expected_loss"),
        )
    )


def _binned_log1p(value: Column) -> Column:
    """Round log(1 + `value`) to a multiple of `LOG_STEP`. Null and negative values count as zero."""
    return F.rint(F.log1p(F.greatest(value, F.lit(0))) / LOG_STEP) * LOG_STEP


def _weighted_sum(value: Column) -> Column:
    return F.coalesce(F.sum(value * F.col("orders")), F.lit(0))


def _fit_model(train_df: DataFrame) -> dict[str, float]:
    total_count, cancelled_count = train_df.agg(
        _weighted_sum(F.lit(1)), _weighted_sum(F.col("label"))
    ).first()
    if cancelled_count in (0, total_count):
        # With fewer than two classes, use an intercept-only model that predicts the smoothed base rate.
        odds = (cancelled_count + REGULARISATION) / (
            total_count - cancelled_count + REGULARISATION
        )
        return {"intercept": math.log(odds), **dict.fromkeys(FEATURE_COLUMNS, 0.0)}
    assembled_df = VectorAssembler(
        inputCols=list(FEATURE_COLUMNS), outputCol="features"
    ).transform(train_df)
    model = LogisticRegression(
        weightCol="orders", regParam=REGULARISATION, tol=1e-5
    ).fit(assembled_df)
    coefficients = zip(
        FEATURE_COLUMNS, model.coefficients.toArray().tolist(), strict=True
    )
    return {"intercept": model.intercept, **dict(coefficients)}


def _predict_risk(weights: dict[str, float]) -> Column:
    margin = sum(
        (F.col(name) * weights[name] for name in FEATURE_COLUMNS),
        F.lit(weights["intercept"]),
    )
    return 1 / (1 + F.exp(-margin))


def _evaluate_model(predictions: DataFrame) -> DataFrame:
    """Compute calibration metrics and ROC AUC for each subset."""
    counts_by_score = predictions.groupBy("subset", F.col("risk").alias("level")).agg(
        _weighted_sum(F.col("label")).alias("cancelled"),
        _weighted_sum(1 - F.col("label")).alias("delivered"),
        _weighted_sum(F.col("risk")).alias("risk"),
    )
    cumulative_delivered = F.sum("delivered").over(
        Window.partitionBy("subset").orderBy("level")
    )
    concordant_pairs = (cumulative_delivered - F.col("delivered") / 2) * F.col(
        "cancelled"
    )
    cancelled = F.sum("cancelled")
    delivered = F.sum("delivered")
    return (
        counts_by_score.withColumn("wins", concordant_pairs)
        .groupBy("subset")
        .agg(
            (cancelled + delivered).alias("orders"),
            (cancelled / (cancelled + delivered)).alias("cancelled_share"),
            (F.sum("risk") / (cancelled + delivered)).alias("mean_risk"),
            F.try_divide(F.sum("wins"), cancelled.cast("double") * delivered).alias(
                "roc_area"
            ),
        )
    )
