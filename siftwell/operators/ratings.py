"""Per-URL rating metrics over the full review archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siftwell.functions.text import site_of
from siftwell.functions.times import DAY, period_number
from siftwell.operators.joins import join_lookup
from siftwell.operators.ordered import with_running_aggregates
from siftwell.operators.scores import posted_at, filter_valid_reviews
from siftwell.session import materialize


def _url_totals(reviews: DataFrame) -> DataFrame:
    grouped = filter_valid_reviews(reviews).groupBy("url")
    return grouped.agg(
        F.count("*").alias("num_reviews"), F.sum("score").alias("total_score")
    )


def _mean_of_totals() -> Column:
    return F.sum("total_score") / F.sum("num_reviews")


def leaderboard(reviews: DataFrame, prior_weight: float = 10) -> DataFrame:
    """Rank URLs by Bayesian average, using a prior of ``prior_weight`` reviews at the global mean.

    The prior prevents a URL with a single high score from outranking one with many good scores.
    """
    totals = _url_totals(reviews)
    prior_total = totals.agg(_mean_of_totals()).scalar() * prior_weight
    scored = totals.select(
        "url",
        "num_reviews",
        (F.col("total_score") / F.col("num_reviews")).alias("avg_score"),
        (
            (F.col("total_score") + prior_total) / (F.col("num_reviews") + prior_weight)
        ).alias("weighted_score"),
    )
    order_by = [F.desc("weighted_score"), F.desc("num_reviews"), F.asc("url")]
    return with_running_aggregates(scored, [], order_by, sums={"position": F.lit(1)})


def site_scores(reviews: DataFrame) -> DataFrame:
    """Aggregate counts and mean score by normalized site. Each distinct URL is parsed only once."""
    return (
        _url_totals(reviews)
        .groupBy(site_of("url").alias("site"))
        .agg(
            F.count("*").alias("num_urls"),
            F.sum("num_reviews").alias("num_reviews"),
            _mean_of_totals().alias("avg_score"),
        )
    )


def url_summary(reviews: DataFrame) -> DataFrame:
    """Return each URL's review count, first and last post times, number of active days and latest score."""
    return (
        filter_valid_reviews(reviews)
        .groupBy("url")
        .agg(
            F.count("*").alias("num_reviews"),
            F.min(posted_at()).alias("first_posted"),
            F.max(posted_at()).alias("last_posted"),
            F.count_distinct(period_number(posted_at(), DAY)).alias("active_days"),
            F.max(F.struct("post_time", "processing_time", "score"))["score"].alias(
                "latest_score"
            ),
        )
    )


def _score_histogram(reviews: DataFrame) -> DataFrame:
    """Count reviews per URL and score, adding the cumulative count ``up_to`` and the URL's ``total`` and median."""
    counts = (
        filter_valid_reviews(reviews)
        .groupBy("url", "score")
        .agg(F.count("*").alias("num_reviews"))
    )
    count = F.col("num_reviews")
    histogram = materialize(
        with_running_aggregates(
            counts, ["url"], ["score"], sums={"up_to": count}, totals={"total": count}
        )
    )
    midpoint_offset = F.col("up_to") * 2 - F.col("total")
    median_bounds = histogram.groupBy("url").agg(
        F.min(F.when(midpoint_offset >= 0, F.col("score"))).alias("lower_middle"),
        F.min(F.when(midpoint_offset > 0, F.col("score"))).alias("upper_middle"),
    )
    median = F.col("lower_middle") / 2 + F.col("upper_middle") / 2
    return join_lookup(
        histogram, median_bounds.withColumn("median_score", median), "url"
    )


def score_distribution(reviews: DataFrame) -> DataFrame:
    """Return the share and cumulative share of each score per URL, along with the URL's exact median."""
    return _score_histogram(reviews).select(
        "url",
        "score",
        "num_reviews",
        (F.col("num_reviews") / F.col("total")).alias("share"),
        (F.col("up_to") / F.col("total")).alias("cumulative_share"),
        "median_score",
    )


def robust_scores(reviews: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Compute each URL's Huber M-estimate of location, where residuals clipped to +/- ``threshold`` sum to zero.

    The solution is exact rather than iterative. The sum of clipped residuals is a non-increasing piecewise linear
    function of the location, with breakpoints at each score +/- ``threshold``. Running sums give its value at
    each breakpoint, and the root lies on the last segment that starts above zero.

    The estimate is within ``threshold`` of the median, so scores are centered on the median and clamped to twice
    the threshold. This preserves the result and prevents precision loss in the sums from extreme outliers.
    """
    count = F.col("num_reviews")
    offset = F.col("offset")
    side = F.col("side")
    clamped_offset = F.greatest(
        F.least(F.col("score") - F.col("median_score"), F.lit(2 * threshold)),
        F.lit(-2 * threshold),
    )
    breakpoints = (
        _score_histogram(reviews)
        .select(
            "url",
            "score",
            "num_reviews",
            "total",
            "median_score",
            (F.col("upper_middle") - F.col("lower_middle") >= 2 * threshold).alias(
                "split"
            ),
            clamped_offset.alias("offset"),
            F.explode(F.lit([-1, 1])).alias("side"),
        )
        .withColumn("bend", offset + side * threshold)
    )
    order_by = ["bend", "side", "score"]
    sums = {
        "in_reach": -side * count,
        "offsets_in_reach": -side * count * offset,
        "bends_passed": count,
    }
    segments = with_running_aggregates(breakpoints, ["url"], order_by, sums=sums)

    # On the segment after a breakpoint, the sum of clipped residuals at x is intercept - in_reach * x.
    intercept = (F.col("total") - F.col("bends_passed")) * threshold + F.col(
        "offsets_in_reach"
    )
    root = F.try_divide(intercept, F.col("in_reach"))
    last_root = F.max(
        F.when(root > F.col("bend"), F.struct(*order_by, root.alias("root")))
    )["root"]
    # If no score is within the threshold of the median, the sum is zero on an interval centered on the median.
    shift = F.when(F.bool_or("split"), 0.0).otherwise(last_root)
    return segments.groupBy("url").agg(
        F.max("total").alias("num_reviews"),
        (F.sum(F.when(side > 0, F.col("score") * count)) / F.max("total")).alias(
            "avg_score"
        ),
        (F.max("median_score") + shift).alias("robust_score"),
    )
