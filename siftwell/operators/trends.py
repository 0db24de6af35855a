"""Review trends over time.

Reviews are pre-aggregated per URL and hour or day before window functions are applied. This limits skew, since
even the most reviewed URL contributes at most one row per hour.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from siftwell.functions.times import HOUR, period_number, period_start, utc_date
from siftwell.operators.ordered import top_n_per_group
from siftwell.operators.scores import count_and_mean, posted_at, filter_valid_reviews


def _with_hour(reviews: DataFrame) -> DataFrame:
    return filter_valid_reviews(reviews).withColumn(
        "hour_start", period_start(posted_at(), HOUR)
    )


def _with_day(reviews: DataFrame) -> DataFrame:
    return filter_valid_reviews(reviews).withColumn("day", utc_date(posted_at()))


def _hourly_totals(reviews: DataFrame) -> DataFrame:
    grouped = _with_hour(reviews).groupBy("url", "hour_start")
    totals = grouped.agg(
        F.count("*").alias("num_reviews"), F.sum("score").alias("total_score")
    )
    return totals.withColumn("hour", period_number("hour_start", HOUR))


def _hour_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    return (
        Window.partitionBy("url").orderBy("hour").rangeBetween(start_offset, end_offset)
    )


def top_urls_per_hour(reviews: DataFrame, count: int = 5) -> DataFrame:
    """Return the most reviewed URLs per hour, with their share of that hour's reviews."""
    # Include each hour's total as a null-URL subtotal row that ranks first, to avoid a second scan.
    with_totals = (
        _with_hour(reviews)
        .groupingSets([["hour_start", "url"], ["hour_start"]], "hour_start", "url")
        .agg(*count_and_mean())
    )
    top_urls = top_n_per_group(
        with_totals,
        ["hour_start"],
        [F.desc("num_reviews"), F.asc_nulls_first("url")],
        count + 1,
    )
    total = F.max("num_reviews").over(Window.partitionBy("hour_start"))
    return top_urls.select(
        "hour_start",
        (F.col("position") - 1).alias("position"),
        "url",
        "num_reviews",
        "avg_score",
        (F.col("num_reviews") / total).alias("share"),
    ).filter(F.col("position") > 0)


def rolling_scores(reviews: DataFrame) -> DataFrame:
    """Compute each URL's rolling 24-hour count and mean score, up to and including each hour with reviews."""
    trailing_window = _hour_range_window(-23, 0)
    rolling_count = F.sum("num_reviews").over(trailing_window)
    return _hourly_totals(reviews).select(
        "url",
        "hour_start",
        "num_reviews",
        rolling_count.alias("reviews_24h"),
        (F.sum("total_score").over(trailing_window) / rolling_count).alias(
            "avg_score_24h"
        ),
    )


def review_bursts(
    reviews: DataFrame, min_reviews: int = 8, factor: int = 6, baseline_hours: int = 24
) -> DataFrame:
    """Find hours where a URL's review count exceeds ``factor`` times its rate over the prior ``baseline_hours``."""
    baseline_window = _hour_range_window(-baseline_hours, -1)
    baseline_count = F.sum("num_reviews").over(baseline_window)
    return (
        _hourly_totals(reviews)
        .select(
            "url",
            "hour_start",
            "num_reviews",
            (F.col("total_score") / F.col("num_reviews")).alias("avg_score"),
            F.coalesce(baseline_count, F.lit(0)).alias("baseline_reviews"),
            (F.sum("total_score").over(baseline_window) / baseline_count).alias(
                "baseline_score"
            ),
        )
        .filter(F.col("num_reviews") >= min_reviews)
        .filter(
            F.col("num_reviews") * baseline_hours > F.col("baseline_reviews") * factor
        )
    )


def score_movers(reviews: DataFrame) -> DataFrame:
    """Compare each URL's review count and mean score day over day, where both days have reviews."""
    daily = _with_day(reviews).groupBy("url", "day").agg(*count_and_mean())
    previous = F.lag(F.struct("day", "num_reviews", "avg_score")).over(
        Window.partitionBy("url").orderBy("day")
    )
    return (
        daily.withColumn("previous", previous)
        .filter(F.date_diff("day", "previous.day") == 1)
        .select(
            *daily.columns,
            F.col("previous.num_reviews").alias("previous_reviews"),
            F.col("previous.avg_score").alias("previous_score"),
            (F.col("avg_score") - F.col("previous.avg_score")).alias("score_change"),
        )
    )


def distinct_urls(reviews: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the number of distinct URLs reviewed per day and over the seven days ending on that day.

    Builds one HyperLogLog sketch with ``2 ** precision`` buckets per day and unions seven for the weekly estimate.
    The default precision has a standard error under 1%.
    """
    # Hash first because the sketch ignores empty strings, and an empty URL must still be counted.
    sketch = F.hll_sketch_agg(F.xxhash64("url"), precision)
    daily = (
        _with_day(reviews)
        .groupBy("day")
        .agg(F.count("*").alias("num_reviews"), sketch.alias("sketch"))
    )
    is_same_day = F.col("age") == 0
    return (
        daily.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("day", "age").alias("day"))
        .agg(
            F.max(F.when(is_same_day, F.col("num_reviews"))).alias("num_reviews"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "urls_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("urls_7d"),
        )
        .filter(F.col("num_reviews").isNotNull())
        .withColumn("urls_7d", F.greatest("urls_7d", "urls_day"))
    )
