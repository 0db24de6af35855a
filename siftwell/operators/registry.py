"""Operators for the category registry, the append-only set of all categories seen so far."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.operators.logs import CATEGORY_LABEL, with_fields


def _stack(known: DataFrame, incoming: DataFrame) -> DataFrame:
    registered = known.select("category", F.lit(False).alias("is_new"))
    return registered.unionByName(
        incoming.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )


def merge_categories(known: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union and deduplicate categories, setting ``is_new`` for those not in ``known``."""
    return (
        _stack(known, incoming)
        .groupBy("category")
        .agg(F.bool_and("is_new").alias("is_new"))
    )


def merge_staged_categories(known: DataFrame, staged: DataFrame) -> DataFrame:
    """Merge as in ``merge_categories``, adding each category's count of distinct staged hours and the earliest one."""
    return (
        _stack(known, staged)
        .groupBy("category")
        .agg(
            F.bool_and("is_new").alias("is_new"),
            F.count_distinct("staged_hour").alias("staged_hours"),
            F.min("staged_hour").alias("first_staged"),
        )
    )


def sightings(export: DataFrame, label: str = CATEGORY_LABEL) -> DataFrame:
    """Return the line count and the first and last ``file_hour`` for each category in the logs."""
    return (
        with_fields(export, "category", label=label)
        .dropna(subset="category")
        .groupBy("category")
        .agg(
            F.count("*").alias("num_lines"),
            F.min("file_hour").alias("first_hour"),
            F.max("file_hour").alias("last_hour"),
        )
    )


def drift(
    known: DataFrame, export: DataFrame, label: str = CATEGORY_LABEL
) -> DataFrame:
    """Classify categories as ``idle`` (registry only), ``unregistered`` (logs only) or ``active`` (both)."""
    registered = (
        known.select("category").distinct().withColumn("registered", F.lit(True))
    )
    state = (
        F.when(F.col("registered").isNull(), "unregistered")
        .when(F.col("num_lines").isNull(), "idle")
        .otherwise("active")
    )
    return (
        sightings(export, label)
        .join(registered, "category", "full")
        .select(
            "category", state.alias("state"), "num_lines", "first_hour", "last_hour"
        )
        .fillna({"num_lines": 0})
    )
