"""Schemas, partitioning and merge rules for the tables that the jobs maintain."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from siftwell import schemas
from siftwell.functions.times import hour_label, utc_date
from siftwell.sources.pooling import MergeSpec, count_and_mean, latest, sums
from siftwell.sources.table import Table

# Tables without a time column are hash-partitioned by key. Existing tables depend on this bucket count.
_BUCKETS = 16


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_BUCKETS))


def hourly_scores(spark: SparkSession, table: str) -> Table:
    """Return the table of review counts and mean scores per URL and hour, partitioned by day."""
    merge_spec = MergeSpec(count_and_mean("num_reviews", "avg_score"))
    return Table(spark, table, schemas.HOURLY_SCORES, utc_date("date"), merge_spec)


def window_stats(spark: SparkSession, table: str) -> Table:
    """Return the table of statistics per URL and publish-time window."""
    date_aggs = {"first_date": "min(first_date)", "last_date": "max(last_date)"}
    merge_spec = MergeSpec(count_and_mean("num_reviews", "score") | date_aggs)
    return Table(
        spark, table, schemas.WINDOW_STATS, hour_label("window_start"), merge_spec
    )


def punctual_stats(spark: SparkSession, table: str) -> Table:
    """Return the table of statistics per URL and window, excluding late deliveries."""
    merge_spec = MergeSpec(
        count_and_mean("num_reviews", "score") | sums("late_reviews")
    )
    return Table(
        spark, table, schemas.ON_TIME_STATS, hour_label("window_start"), merge_spec
    )


def score_alerts(spark: SparkSession, table: str) -> Table:
    """Return the table of windows in which a URL scored far below its baseline. A null score retracts an alert."""
    merge_spec = MergeSpec(
        latest("num_reviews", "score", "baseline_score"), live="score IS NOT NULL"
    )
    return Table(
        spark, table, schemas.SCORE_ALERTS, hour_label("window_start"), merge_spec
    )


def review_sessions(spark: SparkSession, table: str) -> Table:
    """Return the sessions table, partitioned by end time, which determines whether a new review can affect a session.

    A row with a null score is a tombstone for a session that was merged into a longer one.
    """
    merge_spec = MergeSpec(latest("num_reviews", "score"), live="score IS NOT NULL")
    return Table(
        spark, table, schemas.REVIEW_SESSIONS, hour_label("last_published"), merge_spec
    )


def service_windows(spark: SparkSession, table: str) -> Table:
    """Return the table of line and error counts per service and window of log entry time."""
    merge_spec = MergeSpec(sums("num_lines", "num_errors"))
    return Table(
        spark, table, schemas.SERVICE_WINDOWS, hour_label("window_start"), merge_spec
    )


def service_registry(spark: SparkSession, table: str) -> Table:
    """Return the table of each category's first and last logged hour. A category is new only if all its entries are."""
    spec = MergeSpec(
        {
            "is_new": "bool_and(is_new)",
            "first_hour": "min(first_hour)",
            "last_hour": "max(last_hour)",
        }
    )
    return Table(spark, table, schemas.SERVICE_REGISTRY, _bucket("category"), spec)


def word_totals(spark: SparkSession, table: str) -> Table:
    """Return the table of occurrence and file counts per word."""
    return Table(
        spark,
        table,
        schemas.WORD_TOTALS,
        _bucket("word"),
        MergeSpec(sums("count", "num_files")),
    )
