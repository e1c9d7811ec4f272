"""Jobs that build feature datasets and models from cleaned orders."""

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull

from marketmill import schemas
from marketmill.errors import UnreadableInputError
from marketmill.operators.frames import get_max_date
from marketmill.plans import buyers, repurchase, sellers
from marketmill.sources.files import Folder
from marketmill.sources.parquet import read_checked, write_parquet
from marketmill.sources.scratch import checkpointed

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureReport:
    """Row counts written by a feature job, in total and per segment."""

    rows_written: int
    per_segment: dict[str, int]


def _write_features(df: DataFrame, labels: list[str], path: str) -> FeatureReport:
    observation = Observation()
    label_counts = (
        count_if(col("segment_label") == label).alias(label) for label in labels
    )
    write_parquet(df.observe(observation, *label_counts), path)
    report = FeatureReport(sum(observation.get.values()), observation.get)
    log.info("wrote %s: %s", path, report)
    return report


def score_sellers(
    spark: SparkSession, transactions_path: str, sellers_path: str, output_path: str
) -> FeatureReport | None:
    """Overwrite the seller scores at ``output_path``. If no order has a date, skip the write and return None."""
    transactions = read_checked(spark, transactions_path, schemas.TRANSACTIONS)
    seller_profiles = read_checked(spark, sellers_path, schemas.SELLERS)
    if transactions.filter(isnotnull("order_date")).isEmpty():
        log.warning("no dated order in %s, so no seller is scored", transactions_path)
        return None
    labels = [*sellers.SEGMENT_THRESHOLDS, sellers.LOWEST_SEGMENT]
    return _write_features(
        sellers.seller_scores(transactions, seller_profiles), labels, output_path
    )


def segment_buyers(
    spark: SparkSession, transactions_path: str, output_path: str, exact: bool = True
) -> FeatureReport:
    """Overwrite the buyer segments at ``output_path``. Raises ``InsufficientDataError`` for fewer than four buyers."""
    segment_func = buyers.user_segments if exact else buyers.estimated_user_segments
    segments = segment_func(
        read_checked(spark, transactions_path, schemas.TRANSACTIONS)
    )
    return _write_features(segments, list(schemas.BUYER_SEGMENTS), output_path)


def train_repurchase_model(transactions: DataFrame, model_path: str) -> DataFrame:
    """Fit the repurchase model with the last 30 days held out, and return the holdout predictions.

    Writes the model to ``model.json`` and the holdout metrics to ``quality.json`` under ``model_path``.
    """
    latest_sale_date = get_max_date(
        buyers.filter_dated_sales(transactions), "order_date"
    )
    cutoff = latest_sale_date and latest_sale_date - repurchase.PREDICTION_HORIZON
    model = repurchase.fit(transactions, cutoff)
    predictions = checkpointed(repurchase.predict(transactions, model, cutoff))
    metrics = repurchase.evaluate_predictions(predictions)

    model_dir = Folder(transactions.sparkSession, model_path)
    model_dir.write_text("model.json", json.dumps(asdict(model)))
    model_dir.write_text(
        "quality.json", json.dumps({"cutoff": cutoff and cutoff.isoformat(), **metrics})
    )
    log.info("repurchase model on the 30 days after %s: %s", cutoff, metrics)
    return predictions


def score_repurchase(transactions: DataFrame, model_path: str) -> DataFrame:
    """Use a saved model to predict each buyer's probability of ordering in the 30 days after the latest sale."""
    model_json = Folder(transactions.sparkSession, model_path).read_text("model.json")
    if not model_json:
        raise UnreadableInputError(f"no repurchase model at {model_path}")
    as_of_date = get_max_date(buyers.filter_dated_sales(transactions), "order_date")
    model = repurchase.RepurchaseModel(**json.loads(model_json))
    return repurchase.predict(transactions, model, as_of_date).drop("repurchased")
