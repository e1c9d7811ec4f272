"""Logistic regression model that predicts whether a buyer orders again within 30 days."""

import math
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    isnotnull,
    lit,
    log1p,
    when,
)

from marketmill.functions import measures as m
from marketmill.plans.buyers import filter_dated_sales
from marketmill.sources.scratch import checkpointed

PREDICTION_HORIZON = timedelta(days=30)


def build_buyer_features(transactions: DataFrame, cutoff: date | None) -> DataFrame:
    """Build each buyer's features as of the cutoff date, with a ``repurchased`` label for the prediction horizon."""
    age_days = datediff(lit(cutoff).cast("date"), "order_date")
    in_lookback = age_days.between(0, m.LOOKBACK_DAYS)
    return (
        filter_dated_sales(transactions)
        .filter(isnotnull("buyer_id") & (age_days >= -PREDICTION_HORIZON.days))
        .groupBy(col("buyer_id").alias("user_id"))
        .agg(
            F.min(when(age_days >= 0, age_days)).cast("bigint").alias("recency_days"),
            m.null_to_zero(
                F.max(when(in_lookback, age_days)) - F.min(when(in_lookback, age_days))
            ).alias("active_days"),
            count_if(age_days.between(0, PREDICTION_HORIZON.days - 1)).alias(
                "orders_30d"
            ),
            count_if(in_lookback).alias("orders_90d"),
            bool_or(age_days < 0).alias("repurchased"),
        )
        .filter(isnotnull("recency_days"))
    )


# Model inputs from ``build_buyer_features``. They are log-transformed to limit the influence of very active buyers.
FEATURES = ("recency_days", "active_days", "orders_30d", "orders_90d")


@dataclass(frozen=True)
class RepurchaseModel:
    """Fitted coefficients. The repurchase log odds are ``intercept`` plus each weight times ``log(1 + feature)``."""

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the repurchase probability for rows from ``build_buyer_features``."""
        log_odds = sum(
            (log1p(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-log_odds))


def fit(transactions: DataFrame, cutoff: date | None) -> RepurchaseModel:
    """Train on the last complete prediction horizon as of the cutoff date. Later orders are ignored.

    If either class is missing from that period, return an intercept-only model of the smoothed repurchase rate.
    """
    examples = checkpointed(
        build_buyer_features(transactions, cutoff and cutoff - PREDICTION_HORIZON)
    )
    positive_count, negative_count = examples.agg(
        count_if("repurchased"), count_if(~col("repurchased"))
    ).first()
    if not (positive_count and negative_count):
        return RepurchaseModel(
            math.log((positive_count + 1) / (negative_count + 1)), {}
        )
    training_data = examples.select(
        array_to_vector(array(*map(log1p, FEATURES))).alias("features"),
        col("repurchased").cast("double").alias("label"),
    )
    lr_model = LogisticRegression(regParam=0.01, maxIter=50, tol=1e-5).fit(
        training_data
    )
    # Round for reproducibility: the last digits depend on floating-point summation order.
    weights = {
        name: round(float(weight), 6)
        for name, weight in zip(FEATURES, lr_model.coefficients)
    }
    return RepurchaseModel(round(lr_model.intercept, 6), weights)


def predict(
    transactions: DataFrame, model: RepurchaseModel, cutoff: date | None
) -> DataFrame:
    """Return each buyer's predicted ``probability`` as of the cutoff, with the observed ``repurchased`` label."""
    probability = model.probability().alias("probability")
    return build_buyer_features(transactions, cutoff).select(
        "user_id", "recency_days", "repurchased", probability
    )


def evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Compute ROC AUC for the model and a recency-only baseline, plus the predicted and observed repurchase rates."""
    label = col("repurchased").cast("double")
    summary = predictions.agg(
        count("*").alias("buyers"),
        avg(label).alias("repurchased_share"),
        avg("probability").alias("mean_probability"),
    ).first()

    def area_under_roc(score: Column) -> float | None:
        if summary.repurchased_share in (None, 0, 1):
            return None
        scored = predictions.select(
            score.cast("double").alias("rawPrediction"), label.alias("label")
        )
        return BinaryClassificationEvaluator(numBins=0).evaluate(scored)

    return {
        **summary.asDict(),
        "auc": area_under_roc(col("probability")),
        "recency_auc": area_under_roc(-col("recency_days")),
    }
