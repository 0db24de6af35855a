"""Compute hourly review scores and maintain the aggregates once the raw reviews are no longer available."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell import schemas
from siftwell.functions.columns import is_finite, weighted_mean
from siftwell.functions.times import (
    DAY,
    HOUR,
    epoch_millis,
    hour_of_day,
    timestamp_literal,
    is_epoch_millis,
    period_number,
    period_start,
    utc_date,
)
from siftwell.hours import HourRange, format_day
from siftwell.operators.ordered import with_running_aggregates


def filter_valid_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews with a non-null URL, a finite score and a post time in the years 1 to 9999."""
    return reviews.filter(
        F.col("url").isNotNull()
        & is_finite("score")
        & is_epoch_millis(F.col("post_time"))
    )


def posted_at() -> Column:
    """Convert ``post_time`` from epoch milliseconds to a timestamp."""
    return F.timestamp_millis("post_time")


def posted_in(hours: HourRange) -> Column:
    """Build a range predicate on the raw ``post_time`` column, so Parquet predicate pushdown can skip files."""
    return F.col("post_time").between(
        epoch_millis(hours.start), epoch_millis(hours.end) - 1
    )


def count_and_mean(mean_alias: str = "avg_score") -> list[Column]:
    """Return aggregate expressions for ``num_reviews`` and the mean score, aliased as ``mean_alias``."""
    return [F.count("*").alias("num_reviews"), F.avg("score").alias(mean_alias)]


def scores_by_post_hour(reviews: DataFrame) -> DataFrame:
    """Compute the review count and mean score per URL and posting hour."""
    grouped = filter_valid_reviews(reviews).groupBy(
        "url", period_start(posted_at(), HOUR).alias("date")
    )
    return grouped.agg(*count_and_mean()).select(*schemas.HOURLY_SCORES.names)


def scores_by_folder_hour(reviews: DataFrame) -> DataFrame:
    """Compute the review count and mean score per URL and hour, taking the date from the archive partition ``day``.

    Only the hour of day comes from the post time, so a day's scores depend on a single partition and are final
    once it is complete. The trade-off is that a late review archived after midnight counts toward the later day.
    """
    grouped = filter_valid_reviews(reviews).groupBy(
        "url", "day", hour_of_day(posted_at()).alias("hour")
    )
    day_start = F.unix_date(F.to_date("day", "yyyyMMdd")).cast("bigint") * DAY
    hourly_scores = grouped.agg(*count_and_mean()).withColumn(
        "date", F.timestamp_seconds(day_start + F.col("hour") * HOUR)
    )
    return hourly_scores.select(*schemas.HOURLY_SCORES.names)


def scores_for_posting_hour(reviews: DataFrame, hour: HourRange) -> DataFrame:
    """Compute per-URL scores for one posting hour, with a count of late reviews archived on a later ``day``."""
    late_count = F.count_if(F.col("day") > format_day(hour.first_day))
    return (
        filter_valid_reviews(reviews)
        .filter(posted_in(hour))
        .groupBy("url")
        .agg(
            *count_and_mean(),
            timestamp_literal(hour.start).alias("date"),
            late_count.alias("filed_next_day"),
        )
    )


def totals_and_counts(reviews: DataFrame) -> DataFrame:
    """Compute each URL's row count and the count, sum and mean of its finite scores in a single aggregation."""
    finite_score = F.when(is_finite("score"), F.col("score"))
    return (
        reviews.filter(F.col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.count("*").alias("num_rows"),
            F.count(finite_score).alias("num_reviews"),
            F.sum(finite_score).alias("total_score"),
            F.avg(finite_score).alias("avg_score"),
        )
    )


def deduplicate_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate rows written by reruns, keeping the one with the highest review count per URL and hour.

    Rows without a URL, a positive count or a finite mean are dropped first. ``versions`` is the number of valid
    rows for the key, and ``conflicting`` indicates whether their counts or means differed.
    """
    is_valid = (
        F.col("url").isNotNull() & (F.col("num_reviews") >= 1) & is_finite("avg_score")
    )
    has_conflict = (F.min("num_reviews") != F.max("num_reviews")) | (
        F.min("avg_score") != F.max("avg_score")
    )
    return (
        scores.filter(is_valid)
        .groupBy("url", "date")
        .agg(
            F.max(F.struct("num_reviews", "avg_score")).alias("kept"),
            F.count("*").alias("versions"),
            has_conflict.alias("conflicting"),
        )
        .select("url", "kept.*", "date", "versions", "conflicting")
    )


def missing_hours(scores: DataFrame) -> DataFrame:
    """Find gaps of consecutive hours with no rows between the first and last loaded hour."""
    loaded_hours = scores.select(period_number("date", HOUR).alias("hour")).distinct()
    # Emit +1 at the start of each loaded hour and -1 at its end; these cancel out between consecutive hours.
    boundaries = (
        loaded_hours.select(
            F.stack(F.lit(2), "hour", F.lit(1), F.col("hour") + 1, F.lit(-1)).alias(
                "hour", "step"
            )
        )
        .groupBy("hour")
        .agg(F.sum("step").alias("step"))
        .filter(F.col("step") != 0)
    )
    return (
        with_running_aggregates(
            boundaries,
            [],
            ["hour"],
            maxima={"last_stop": F.when(F.col("step") < 0, F.col("hour"))},
        )
        .filter(F.col("last_stop") < F.col("hour"))
        .select(
            F.timestamp_seconds(F.col("last_stop") * HOUR).alias("gap_start"),
            F.timestamp_seconds(F.col("hour") * HOUR).alias("gap_end"),
            (F.col("hour") - F.col("last_stop")).alias("missing_hours"),
        )
    )


def stale_hours(scores: DataFrame, reviews: DataFrame, hours: HourRange) -> DataFrame:
    """Find hours in the range where stored scores differ from the archive, counting missing, extra and changed URLs."""

    def pack_metrics(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            "url", "date", F.struct("num_reviews", "avg_score").alias(alias)
        )

    stored = F.col("stored")
    archived = F.col("archived")
    has_changed = (stored.num_reviews != archived.num_reviews) | (
        F.abs(stored.avg_score - archived.avg_score) > 1e-9
    )
    return (
        pack_metrics(
            deduplicate_scores(scores.filter(hours.holds(F.col("date")))), "stored"
        )
        .join(
            pack_metrics(
                scores_by_post_hour(reviews.filter(posted_in(hours))), "archived"
            ),
            ["url", "date"],
            "full",
        )
        .groupBy("date")
        .agg(
            F.sum(F.zeroifnull(stored.num_reviews)).alias("stored_reviews"),
            F.sum(F.zeroifnull(archived.num_reviews)).alias("archived_reviews"),
            F.count_if(stored.isNull()).alias("missing_urls"),
            F.count_if(archived.isNull()).alias("extra_urls"),
            F.count_if(has_changed).alias("changed_urls"),
        )
        .filter(F.greatest("missing_urls", "extra_urls", "changed_urls") > 0)
    )


def combined_daily_scores(stream_stats: DataFrame, scores: DataFrame) -> DataFrame:
    """Combine streaming and batch scores per URL and day, with per-job row and review counts and a weighted mean."""
    day = utc_date("window_start").alias("day")
    stream_scores = stream_stats.select(
        "url", day, "num_reviews", "score", F.lit("stream").alias("job")
    )
    batch_scores = scores.select(
        "url", utc_date("date"), "num_reviews", "avg_score", F.lit("batch")
    )
    count_exprs = []
    for job in ("stream", "batch"):
        review_count = F.when(F.col("job") == job, F.col("num_reviews"))
        count_exprs += [
            F.count(review_count).alias(f"{job}_rows"),
            F.zeroifnull(F.sum(review_count)).alias(f"{job}_reviews"),
        ]
    return (
        stream_scores.union(batch_scores)
        .groupBy("url", "day")
        .agg(*count_exprs, weighted_mean("score", "num_reviews").alias("avg_score"))
    )


def roll_up_scores(scores: DataFrame) -> DataFrame:
    """Compute review counts and count-weighted means per URL and day, per URL, per day and overall."""
    levels = F.lit(["url_day", "url", "day", "all"])
    return (
        deduplicate_scores(scores)
        .withColumn("day", utc_date("date"))
        .cube("url", "day")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("num_reviews").alias("num_reviews"),
            weighted_mean("avg_score", "num_reviews").alias("avg_score"),
        )
        .select("level", "url", "day", "num_reviews", "avg_score")
    )
