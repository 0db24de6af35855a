"""Data quality checks and deduplication for archived reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.columns import is_finite, with_columns_once
from siftwell.functions.times import DAY, parse_day_and_clock, period_number
from siftwell.operators.scores import filter_valid_reviews

ARCHIVE_WINDOW_SECONDS = 900

# The scores of the rating scale: half a star to five stars.
STANDARD_SCORES = [half_stars / 2 for half_stars in range(1, 11)]


def audit_days(
    reviews: DataFrame, window_seconds: int = ARCHIVE_WINDOW_SECONDS
) -> DataFrame:
    """Count nulls, non-standard scores, reviews posted on another day and empty windows for each archived ``day``.

    Rows whose ``day`` and ``slot`` do not parse to a valid timestamp are dropped. A compacted day has no
    slot values, so its ``empty_windows`` is null.
    """
    quality_checks = {
        "null_urls": F.col("url").isNull(),
        "null_scores": F.col("score").isNull(),
        "null_post_times": F.col("post_time").isNull(),
        "odd_scores": ~F.col("score").isin(STANDARD_SCORES),
    }
    # Pre-aggregate by slot so that each slot name is parsed once rather than for every row.
    per_slot = reviews.groupBy(
        "day", "slot", F.floor(F.col("post_time") / (DAY * 1000)).alias("post_day")
    ).agg(
        F.count("*").alias("num_rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ),
    )
    day_offset = F.col("post_day") - period_number("window", DAY)
    date_checks = {"posted_earlier": day_offset < 0, "posted_later": day_offset > 0}
    empty_windows = DAY // window_seconds - F.count_distinct(
        period_number("window", window_seconds)
    )
    return (
        with_columns_once(
            per_slot,
            window=parse_day_and_clock("day", F.coalesce("slot", F.lit("0000"))),
        )
        .dropna(subset="window")
        .groupBy("day")
        .agg(
            *(F.sum(name).alias(name) for name in ("num_rows", *quality_checks)),
            *(
                F.sum(F.when(condition, F.col("num_rows")).otherwise(0)).alias(name)
                for name, condition in date_checks.items()
            ),
            F.when(F.bool_and(F.col("slot").isNotNull()), empty_windows).alias(
                "empty_windows"
            ),
        )
    )


def summarize_days(reviews: DataFrame) -> DataFrame:
    """Compute control totals per ``day``, which a rewrite of the archive must preserve."""
    score = F.when(is_finite("score"), F.col("score"))
    return reviews.groupBy("day").agg(
        F.count("*").alias("num_rows"),
        F.count_distinct("url").alias("num_urls"),
        F.sum(score).alias("total_score"),
        F.avg(score).alias("avg_score"),
        F.min("processing_time").alias("first_processed"),
        F.max("processing_time").alias("last_processed"),
    )


def deduplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate redelivered or resent reviews, keeping the copy that was processed first."""
    return (
        filter_valid_reviews(reviews)
        .groupBy("url", "score", "post_time")
        .agg(
            F.min(F.struct("processing_time", "file_path")).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("url", "score", "post_time", "first.*", "copies")
    )
