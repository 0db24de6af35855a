"""Hourly log anomaly detection, using each service's other hours as its baseline.

Three signals are measured, each as an approximate z-score: volume, severity distribution and message wording.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.functions.shapes import shape_of
from siftwell.functions.times import HOUR, period_start
from siftwell.operators.joins import join_lookup
from siftwell.operators.logs import CATEGORY_LABEL
from siftwell.operators.ordered import with_running_aggregates
from siftwell.operators.services import parse_timestamped_entries
from siftwell.session import materialize

_KEY_COLUMNS = ["category", "hour_start"]

# Converts median absolute deviation (MAD) to standard deviation, assuming a normal distribution.
_MAD_TO_DEVIATION = 1.4826

# Services with at least this many lines per hour use their median traffic share as the baseline, since it is robust
# to incidents. At lower volumes the median is too coarse, often zero, so the mean is used.
_MIN_STEADY_LINES = 10

# Floor on the standard deviation of surprisal, in nats, to avoid false positives for low-variance services.
_MIN_DEVIATION = 0.5


def _anscombe_transform(count: Column) -> Column:
    """Apply the Anscombe transform, giving Poisson noise a standard deviation of about one at any volume."""
    return 2 * F.sqrt(count + 3 / 8)


def _volume_scores(counts: DataFrame) -> DataFrame:
    """Score each hour in a service's lifetime, including hours with no logs, against its baseline traffic share.

    Normalizing by total traffic removes daily seasonality without requiring many days of history.
    """
    volumes = counts.groupBy(*_KEY_COLUMNS).agg(F.sum("count").alias("num_lines"))
    traffic = counts.groupBy("hour_start").agg(F.sum("count").alias("traffic"))
    # Lifetimes only count hours with any traffic, so an outlier timestamp adds one hour instead of centuries.
    hours = materialize(
        with_running_aggregates(
            traffic, [], ["hour_start"], sums={"hour_number": F.lit(1)}
        )
    )
    service_hours = (
        join_lookup(volumes, hours, "hour_start")
        .groupBy("category")
        .agg(
            F.sequence(F.min("hour_number"), F.max("hour_number")).alias("hour_numbers")
        )
        .select("category", F.explode("hour_numbers").alias("hour_number"))
    )
    service_window = Window.partitionBy("category")
    mean_share = F.sum("num_lines").over(service_window) / F.sum("traffic").over(
        service_window
    )
    median_share = F.median(F.col("num_lines") / F.col("traffic")).over(service_window)
    baseline_share = F.when(
        F.median("num_lines").over(service_window) >= _MIN_STEADY_LINES, median_share
    ).otherwise(mean_share)
    robust_stddev = F.greatest(
        F.median(F.abs("residual")).over(service_window) * _MAD_TO_DEVIATION, F.lit(1.0)
    )
    return (
        join_lookup(service_hours, hours, "hour_number")
        .join(volumes, _KEY_COLUMNS, "left")
        .fillna({"num_lines": 0})
        .withColumn("expected_lines", baseline_share * F.col("traffic"))
        .withColumn(
            "residual",
            _anscombe_transform(F.col("num_lines"))
            - _anscombe_transform(F.col("expected_lines")),
        )
        .select(
            *_KEY_COLUMNS,
            "num_lines",
            "expected_lines",
            (F.col("residual") / robust_stddev).alias("volume_score"),
        )
    )


def _surprisal_scores(counts: DataFrame) -> DataFrame:
    """Score how far the surprisal of each hour's severities and message shapes exceeds the service's mean.

    A line's surprisal is the negative log frequency of its severity or shape in the service's other hours.
    Excluding the current hour (leave-one-out) prevents a burst of one new message from inflating its own baseline.
    """
    signals = F.create_map(
        F.lit("severity_score"), "severity", F.lit("wording_score"), "shape"
    )
    count = F.col("count")
    hourly_counts = (
        counts.select(*_KEY_COLUMNS, "count", F.explode(signals).alias("sign", "value"))
        .groupBy(*_KEY_COLUMNS, "sign", "value")
        .agg(F.sum(count).alias("count"))
    )
    join_keys = ["category", "sign", "value"]
    total_counts = hourly_counts.groupBy(*join_keys).agg(F.sum(count).alias("overall"))
    rarity = -F.log(F.col("overall") - count + 0.5)
    hourly_stats = (
        join_lookup(hourly_counts, total_counts, join_keys)
        .groupBy(*_KEY_COLUMNS, "sign")
        .agg(
            F.sum(count).alias("lines"),
            (F.sum(count * rarity) / F.sum(count)).alias("rarity"),
            (F.sum(count * rarity * rarity) / F.sum(count)).alias("squared_rarity"),
        )
    )

    service_window = Window.partitionBy("category", "sign")
    line_count = F.col("lines")
    excess = F.col("excess")

    def weighted_mean(value: Column) -> Column:
        return F.sum(line_count * value).over(service_window) / F.sum(line_count).over(
            service_window
        )

    variance = weighted_mean(F.col("squared_rarity") - F.col("rarity") ** 2 + excess**2)
    score = excess * F.sqrt(line_count / F.greatest(variance, F.lit(_MIN_DEVIATION**2)))
    return (
        hourly_stats.withColumn(
            "surprise",
            F.col("rarity")
            + F.log(F.sum(line_count).over(service_window) - line_count + 1),
        )
        .withColumn("excess", F.col("surprise") - weighted_mean(F.col("surprise")))
        .withColumn("score", F.greatest(score, F.lit(0.0)))
        .groupBy(*_KEY_COLUMNS)
        .pivot("sign", ["severity_score", "wording_score"])
        .max("score")
    )


def score_hours(
    lines: DataFrame, threshold: float = 4.0, label: str = CATEGORY_LABEL
) -> DataFrame:
    """Return one row per service and hour of its lifetime, with the three signal scores and a combined score.

    ``volume_score`` is negative when volume is lower than expected. ``anomaly_score`` is the root sum of squares of
    ``volume_score`` and the larger of the other two scores, which are correlated because errors have distinct wording.
    ``is_anomaly`` is true when it is at least ``threshold``, and ``main_sign`` names the dominant signal.
    """
    counts = materialize(
        parse_timestamped_entries(lines, "severity", "message", label=label)
        .groupBy(
            "category",
            period_start("entry_time", HOUR).alias("hour_start"),
            F.xxhash64("severity").alias("severity"),
            F.xxhash64(shape_of("message")).alias("shape"),
        )
        .count()
    )
    signals = {
        name: F.abs(f"{name}_score") for name in ("volume", "severity", "wording")
    }
    dominant_signal = F.greatest(
        *(
            F.struct(magnitude.alias("size"), F.lit(name).alias("name"))
            for name, magnitude in signals.items()
        )
    )
    return (
        _volume_scores(counts)
        .join(_surprisal_scores(counts), _KEY_COLUMNS, "left")
        .fillna(0.0, ["severity_score", "wording_score"])
        .withColumn(
            "anomaly_score",
            F.hypot("volume_score", F.greatest("severity_score", "wording_score")),
        )
        .withColumn("is_anomaly", F.col("anomaly_score") >= threshold)
        .withColumn("main_sign", dominant_signal["name"])
    )
