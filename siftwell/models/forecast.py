"""Forecast each URL's hourly review volume for a day."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.times import (
    HOUR,
    add_seconds,
    hour_of_day,
    timestamp_literal,
    utc_date,
)
from siftwell.hours import ONE_DAY, HourRange
from siftwell.operators.scores import posted_at, posted_in, filter_valid_reviews


def _hourly_baseline(history: DataFrame, num_days: int) -> Column:
    """Return a map from hour of day to the trimmed mean review count across all URLs.

    Each hour's highest and lowest daily counts are excluded, which removes one spike and one outage.
    """
    count = F.col("count")
    min_count = F.when(F.count("*") == num_days, F.min(count)).otherwise(0)
    trimmed_mean = (
        (F.sum(count) - F.max(count) - min_count) / (num_days - 2)
        if num_days > 3
        else F.lit(0)
    )
    baseline = F.when(trimmed_mean > 0, trimmed_mean).otherwise(F.sum(count) / num_days)
    by_hour = history.groupBy("day", "hour").count().groupBy("hour")
    entries = F.collect_list(F.struct("hour", "typical"))
    return (
        by_hour.agg(baseline.alias("typical")).agg(F.map_from_entries(entries)).scalar()
    )


def _url_weights(history: DataFrame, num_days: int) -> DataFrame:
    """Return each URL's review count, with its peak day capped at about three Poisson sigmas above its other days."""
    daily_counts = history.groupBy("url", "day").count()
    peak = F.max("count")
    non_peak_total = F.sum("count") - peak
    rate = non_peak_total / (num_days - 1)
    return daily_counts.groupBy("url").agg(
        (non_peak_total + F.least(peak, rate + 3 * F.sqrt(rate + 1))).alias("weight")
    )


def forecast_volume(reviews: DataFrame, day: date, history_days: int = 6) -> DataFrame:
    """Return forecast and actual counts for the 24 hours of ``day``, for every URL reviewed in the preceding days.

    Most URLs have too few reviews to estimate their own daily seasonality, so the forecast is the hourly baseline
    across all URLs times the URL's share. Both are robust to one-off spikes.
    """
    if history_days < 2:
        raise ValueError("a forecast needs at least two days of history")
    target_range = HourRange.whole_days(day, day)
    valid_reviews = filter_valid_reviews(reviews).withColumns(
        {"day": utc_date(posted_at()), "hour": hour_of_day(posted_at())}
    )
    history = valid_reviews.filter(
        posted_in(HourRange.whole_days(day - ONE_DAY * history_days, day - ONE_DAY))
    )
    actuals = (
        valid_reviews.filter(posted_in(target_range)).groupBy("url", "hour").count()
    )
    weights = _url_weights(history, history_days)
    share = F.col("weight") / weights.agg(F.sum("weight")).scalar()
    baseline = F.coalesce(
        F.try_element_at(_hourly_baseline(history, history_days), "hour"), F.lit(0.0)
    )
    return (
        weights.withColumn(
            "hour", F.explode(F.sequence(F.lit(0), F.lit(23)).cast("array<bigint>"))
        )
        .join(actuals, ["url", "hour"], "left")
        .select(
            "url",
            add_seconds(
                timestamp_literal(target_range.start), F.col("hour") * HOUR
            ).alias("hour_start"),
            F.coalesce("count", F.lit(0)).alias("actual_reviews"),
            (share * baseline).alias("forecast_reviews"),
        )
    )
