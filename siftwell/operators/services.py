"""Service health metrics derived from logs.

Each report parses the lines once and aggregates them before sorting, so high-volume services do not cause
task skew.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.functions.columns import with_columns_once
from siftwell.functions.text import message_pattern, message_template, words
from siftwell.functions.times import HOUR, add_seconds, period_number, period_start
from siftwell.operators.joins import join_lookup
from siftwell.operators.logs import (
    CATEGORY_LABEL,
    ERROR_SEVERITIES,
    is_error,
    with_fields,
)
from siftwell.operators.ordered import with_running_aggregates, top_n_per_group
from siftwell.session import materialize

# Request log format: method, path and query string, status code and optional duration.
_REQUEST_PATTERN = (
    r"\A([A-Z]+) (/[^ ?\n]*+)[^ \n]*+ [0-9]{3}(?: ([0-9]{1,9})ms)?(?![^ \n])"
)

_PERCENTILES = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}


def parse_timestamped_entries(
    lines: DataFrame, *fields: str, label: str = CATEGORY_LABEL
) -> DataFrame:
    """Parse ``category``, ``entry_time`` and any extra ``fields``, dropping lines with a null category or time."""
    return with_fields(lines, "category", "entry_time", *fields, label=label).dropna(
        subset=["category", "entry_time"]
    )


def _entry_hour() -> Column:
    return period_start("entry_time", HOUR).alias("hour_start")


def _line_and_error_counts() -> list[Column]:
    return [F.count("*").alias("num_lines"), F.count_if(is_error()).alias("num_errors")]


def _line_and_error_totals() -> list[Column]:
    return [
        F.sum("num_lines").alias("num_lines"),
        F.sum("num_errors").alias("num_errors"),
    ]


def _first_and_last_seen() -> list[Column]:
    return [
        F.min("entry_time").alias("first_seen"),
        F.max("entry_time").alias("last_seen"),
    ]


def _error_rate() -> Column:
    return F.col("num_errors") / F.col("num_lines")


def hourly_health(lines: DataFrame, label: str = CATEGORY_LABEL) -> DataFrame:
    """Compute log volume, active pods, warning count and error rate per service and hour."""
    return (
        parse_timestamped_entries(lines, "severity", "pod_name", label=label)
        .groupBy("category", _entry_hour())
        .agg(
            F.count("*").alias("num_lines"),
            F.sum(F.octet_length("raw_line")).alias("num_bytes"),
            F.count_distinct("pod_name").alias("num_pods"),
            F.count_if(F.col("severity") == "WARNING").alias("num_warnings"),
            F.count_if(is_error()).alias("num_errors"),
        )
        .withColumn("error_rate", _error_rate())
    )


def incidents(
    lines: DataFrame,
    min_errors: int = 3,
    min_error_rate: float = 0.2,
    label: str = CATEGORY_LABEL,
) -> DataFrame:
    """Find each service's runs of consecutive hours that reach both ``min_errors`` and ``min_error_rate``."""
    unhealthy_hours = (
        parse_timestamped_entries(lines, "severity", label=label)
        .groupBy("category", _entry_hour())
        .agg(*_line_and_error_counts())
        .filter((F.col("num_errors") >= min_errors) & (_error_rate() >= min_error_rate))
    )
    # Gaps and islands: the hour number minus the row number is constant across consecutive hours.
    island_id = period_number("hour_start", HOUR) - F.row_number().over(
        Window.partitionBy("category").orderBy("hour_start")
    )
    return (
        unhealthy_hours.withColumn("run", island_id)
        .groupBy("category", "run")
        .agg(
            F.min("hour_start").alias("incident_start"),
            add_seconds(F.max("hour_start"), HOUR).alias("incident_end"),
            *_line_and_error_totals(),
            F.max(_error_rate()).alias("peak_error_rate"),
        )
        .drop("run")
    )


def silences(
    lines: DataFrame, seconds: int = HOUR, label: str = CATEGORY_LABEL
) -> DataFrame:
    """Find each service's logging gaps longer than ``seconds``, marked ``ongoing`` if they reach the end of the logs.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last entry are needed.
    """
    periods = materialize(
        parse_timestamped_entries(lines, label=label)
        .groupBy("category", period_number("entry_time", seconds).alias("period"))
        .agg(*_first_and_last_seen())
    )
    next_entry_time = F.lead("first_seen").over(
        Window.partitionBy("category").orderBy("period")
    )
    max_entry_time = periods.agg(F.max("last_seen")).scalar()
    return (
        periods.withColumn("resumed", next_entry_time)
        .select(
            "category",
            F.col("last_seen").alias("silent_from"),
            F.coalesce("resumed", max_entry_time).alias("silent_until"),
            F.col("resumed").isNull().alias("ongoing"),
        )
        .filter(F.col("silent_until") > add_seconds("silent_from", seconds))
    )


def releases(lines: DataFrame, label: str = CATEGORY_LABEL) -> DataFrame:
    """Compare each release's error rate with that of the service's previous release, by first-seen time."""
    release_window = Window.partitionBy("category").orderBy("first_seen", "release")
    return (
        parse_timestamped_entries(lines, "release", "severity", label=label)
        .dropna(subset="release")
        .groupBy("category", "release")
        .agg(*_first_and_last_seen(), *_line_and_error_counts())
        .withColumn("error_rate", _error_rate())
        .withColumn("previous_release", F.lag("release").over(release_window))
        .withColumn("previous_error_rate", F.lag("error_rate").over(release_window))
        .drop("num_errors")
    )


def template_changes(lines: DataFrame, label: str = CATEGORY_LABEL) -> DataFrame:
    """Find message templates that ``appeared`` or ``vanished`` in each release compared with the previous one."""
    template_counts = materialize(
        parse_timestamped_entries(lines, "release", "message", label=label)
        .dropna(subset=["release", "message"])
        .groupBy(
            "category",
            F.col("release").alias("logged_by"),
            message_template("message").alias("template"),
        )
        .agg(
            F.count("*").alias("num_lines"),
            F.min("line_id").alias("example_line_id"),
            *_first_and_last_seen(),
        )
    )
    release_window = Window.partitionBy("category").orderBy("first_seen", "release")
    # Emit each pair of consecutive releases once per release, so it joins to the templates of both.
    release_pairs = (
        template_counts.groupBy("category", F.col("logged_by").alias("release"))
        .agg(F.min("first_seen").alias("first_seen"))
        .select(
            "category",
            "release",
            F.lag("release").over(release_window).alias("previous_release"),
        )
        .dropna()
        .withColumn("logged_by", F.explode(F.array("release", "previous_release")))
    )
    change_type = (
        F.when(F.col("logged_by") == F.col("release"), "appeared")
        .otherwise("vanished")
        .alias("change")
    )
    return (
        template_counts.join(release_pairs, ["category", "logged_by"])
        .groupBy("category", "release", "previous_release", "template")
        .agg(
            F.min(F.struct(change_type, "num_lines", "example_line_id")).alias("only"),
            F.count("*").alias("sides"),
        )
        .filter(F.col("sides") == 1)
        .select("category", "release", "previous_release", "template", "only.*")
    )


def request_latency(lines: DataFrame, label: str = CATEGORY_LABEL) -> DataFrame:
    """Compute request counts and exact latency percentiles per service, method and endpoint.

    Paths are normalized by stripping the query string and replacing numeric segments with ``#``. Percentiles come
    from a duration histogram, so a high-traffic endpoint contributes only one row per distinct duration.
    """
    request_line = F.regexp_extract("message", _REQUEST_PATTERN, 0)
    messages = with_fields(lines, "category", "message", label=label).dropna(
        subset=["category", "message"]
    )
    requests = with_columns_once(
        messages.select("category", "message"), message=request_line
    ).filter("message != ''")
    method, path, duration = (
        F.regexp_extract("message", _REQUEST_PATTERN, group) for group in (1, 2, 3)
    )
    endpoint_keys = ["category", "method", "endpoint"]
    histogram = requests.groupBy(
        "category",
        method.alias("method"),
        F.regexp_replace(path, "(?<=/)[0-9]++(?![^/])", "#").alias("endpoint"),
        duration.try_cast("bigint").alias("ms"),
    ).count()

    timed_count = F.when(F.col("ms").isNotNull(), F.col("count")).otherwise(0)
    cumulative = with_running_aggregates(
        histogram,
        endpoint_keys,
        ["ms"],
        sums={"position": timed_count},
        totals={"timed": timed_count},
    )
    percentile_exprs = (
        F.min(
            F.when(100 * F.col("position") >= percent * F.col("timed"), F.col("ms"))
        ).alias(name)
        for name, percent in _PERCENTILES.items()
    )
    count_exprs = F.sum("count").alias("num_requests"), F.max("timed").alias(
        "timed_requests"
    )
    return cumulative.groupBy(*endpoint_keys).agg(*count_exprs, *percentile_exprs)


def error_correlation(
    lines: DataFrame,
    min_hours: int = 12,
    min_correlation: float = 0.5,
    label: str = CATEGORY_LABEL,
) -> DataFrame:
    """Find service pairs whose hourly error rates are positively correlated over the hours in which both logged.

    Rates are non-negative, so a positive Pearson correlation requires an hour in which both services had errors.
    Candidates are limited to such pairs, and to services with at least ``min_hours`` of logs and a non-constant rate.
    """
    if min_correlation <= 0:
        raise ValueError("min_correlation must be positive")
    service_window = Window.partitionBy("category")
    is_eligible = (F.count("*").over(service_window) >= min_hours) & (
        F.min("rate").over(service_window) < F.max("rate").over(service_window)
    )
    rates = materialize(
        parse_timestamped_entries(lines, "severity", label=label)
        .groupBy("category", _entry_hour())
        .agg(*_line_and_error_counts())
        .select("category", "hour_start", _error_rate().alias("rate"))
        .withColumn("eligible", is_eligible)
        .filter("eligible")
        .drop("eligible")
    )
    rates_a, rates_b = (
        rates.toDF(f"category_{side}", "hour_start", side) for side in "ab"
    )
    shared_error_hours = (
        rates_a.filter("a > 0")
        .join(rates_b.filter("b > 0"), "hour_start")
        .filter("category_a < category_b")
    )
    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    correlation = F.when(
        both_vary, F.covar_pop("a", "b") / (F.stddev_pop("a") * F.stddev_pop("b"))
    )
    return (
        shared_error_hours.select("category_a", "category_b")
        .distinct()
        .join(rates_a, "category_a")
        .join(rates_b, ["category_b", "hour_start"])
        .groupBy("category_a", "category_b")
        .agg(F.count("*").alias("shared_hours"), correlation.alias("correlation"))
        .filter(
            (F.col("shared_hours") >= min_hours)
            & (F.col("correlation") >= min_correlation)
        )
    )


def error_patterns(lines: DataFrame, label: str = CATEGORY_LABEL) -> DataFrame:
    """Group each service's error messages by pattern, ignoring numbers, and include an example line ID."""
    # Prefilter to avoid parsing every line: an error line contains either its severity or a Unicode escape.
    may_be_error = reduce(
        or_, (F.col("raw_line").contains(text) for text in (*ERROR_SEVERITIES, "\\u00"))
    )
    return (
        parse_timestamped_entries(
            lines.filter(may_be_error), "severity", "message", label=label
        )
        .filter(is_error() & F.col("message").isNotNull())
        .groupBy("category", message_pattern("message").alias("pattern"))
        .agg(
            F.count("*").alias("num_lines"),
            *_first_and_last_seen(),
            F.min("line_id").alias("example_line_id"),
        )
    )


def distinctive_words(
    lines: DataFrame, count: int = 10, label: str = CATEGORY_LABEL
) -> DataFrame:
    """Return each service's top words, ranked by term frequency divided by the number of services using the word."""
    word_counts = materialize(
        with_fields(lines, "category", "message", label=label)
        .dropna(subset="category")
        .select("category", F.explode(words("message")).alias("word"))
        .groupBy("category", "word")
        .agg(F.count("*").alias("occurrences"))
    )
    category_counts = word_counts.groupBy("word").agg(
        F.count("*").alias("num_categories")
    )
    weighted = join_lookup(word_counts, category_counts, "word").withColumn(
        "weight", F.col("occurrences") / F.col("num_categories")
    )
    return top_n_per_group(
        weighted, ["category"], [F.desc("weight"), "word"], count
    ).select("category", "position", "word", "occurrences", "num_categories", "weight")


def window_counts(
    lines: DataFrame, seconds: int, label: str = CATEGORY_LABEL
) -> DataFrame:
    """Count lines and errors per service in epoch-aligned tumbling windows of entry time."""
    window_start = period_start("entry_time", seconds).alias("window_start")
    return (
        parse_timestamped_entries(lines, "severity", label=label)
        .groupBy(window_start, "category")
        .agg(*_line_and_error_counts())
    )


def windows_with_errors(counts: DataFrame) -> DataFrame:
    """Filter the output of ``window_counts`` to windows with at least one error, and add their error rate."""
    return counts.filter(F.col("num_errors") > 0).withColumn(
        "error_rate", _error_rate()
    )
