"""Predict which service wrote a log message from the message text alone.

The model is a decision list (Yarowsky, 1994). Each feature, a word or a message's whole shape, maps to the service
that used it most, and a message is classified by its highest-confidence feature. A feature has one rule however many
services use it, so scoring is a lookup and needs no cross join of messages and services.
"""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.shapes import shape_of, shape_words
from siftwell.functions.times import timestamp_literal
from siftwell.operators.joins import broadcast_if_small, join_lookup
from siftwell.operators.logs import CATEGORY_LABEL, with_fields
from siftwell.session import materialize

log = logging.getLogger(__name__)

# Added to every feature's total line count, so that a feature seen once does not get full confidence.
_SMOOTHING_COUNT = 1


def _explode_features(shapes: DataFrame) -> DataFrame:
    """Return one row per shape and feature. The empty feature, shared by all, predicts the most frequent service."""
    base_features = F.array(F.lit(""), F.concat(F.lit("="), F.sha2("shape", 256)))
    return shapes.withColumn(
        "clue", F.explode(F.concat(base_features, shape_words("shape")))
    )


def learn_rules(training_df: DataFrame) -> DataFrame:
    """Learn each feature's ``rule``, a confidence and a category, from rows of ``shape`` and ``category``."""
    shape_counts = training_df.groupBy("shape", "category").count()
    feature_counts = (
        _explode_features(shape_counts)
        .groupBy("clue", "category")
        .agg(F.sum("count").alias("count"))
    )
    top_category = F.max(F.struct("count", "category"))
    confidence = top_category["count"] / (F.sum("count") + _SMOOTHING_COUNT)
    rule = F.struct(
        confidence.alias("reliability"), top_category["category"].alias("category")
    )
    return feature_counts.groupBy("clue").agg(rule.alias("rule"))


def apply_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to rows with a ``shape``. Each distinct shape is scored once."""
    keyed = df.withColumn("shape_id", F.unhex(F.md5("shape")))
    features = _explode_features(keyed.select("shape_id", "shape").distinct()).drop(
        "shape"
    )
    prediction = F.max("rule")["category"].alias("predicted_category")
    predictions = (
        join_lookup(features, rules, "clue").groupBy("shape_id").agg(prediction)
    )
    return keyed.join(broadcast_if_small(predictions), "shape_id", "left").drop(
        "shape_id"
    )


@dataclass(frozen=True)
class PredictionResult:
    """Lines with their predicted category, and the accuracy on the held-out set."""

    lines: DataFrame
    held_out_lines: int
    accuracy: float | None


def predict_categories(
    lines: DataFrame, train_before: datetime, label: str = CATEGORY_LABEL
) -> PredictionResult:
    """Train on categorized lines before ``train_before`` and predict a category for all other lines with a message.

    Categorized lines not used for training form the held-out set on which accuracy is measured.
    """
    parsed = with_fields(lines, "category", "entry_time", "message", label=label)
    entries = parsed.dropna(subset=["entry_time", "message"])
    is_training = F.col("category").isNotNull() & (
        F.col("entry_time") < timestamp_literal(train_before)
    )
    dataset = materialize(
        entries.select(
            "line_id",
            "category",
            shape_of("message").alias("shape"),
            is_training.alias("training"),
        )
    )
    scored = apply_rules(
        dataset.filter(~F.col("training")), learn_rules(dataset.filter("training"))
    )
    predictions = materialize(
        scored.select("line_id", "category", "predicted_category")
    )
    num_held_out, num_correct = predictions.agg(
        F.count("category"),
        F.count_if(F.col("category") == F.col("predicted_category")),
    ).first()
    accuracy = num_correct / num_held_out if num_held_out else None
    log.info("Accuracy on %d held-out lines: %s", num_held_out, accuracy)
    return PredictionResult(predictions, num_held_out, accuracy)
