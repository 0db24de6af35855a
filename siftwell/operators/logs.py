"""Parse JSON log lines and classify them by category, the service that wrote them.

Every function takes a DataFrame with a ``raw_line`` column and leaves that column unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.functions.columns import with_columns_once
from siftwell.functions.json import type_at, string_at, strings_at, with_json_object
from siftwell.functions.paths import export_hour
from siftwell.functions.times import HOUR, parse_rfc3339, period_number, period_start
from siftwell.operators.joins import broadcast_if_small
from siftwell.operators.ordered import with_running_aggregates, top_n_per_group
from siftwell.session import materialize

# The pod labels that identify the service and its release.
CATEGORY_LABEL = "k8s-pod/app_kubernetes_io/instance"
RELEASE_LABEL = "k8s-pod/pod-template-hash"

ERROR_SEVERITIES = ["ERROR", "CRITICAL", "ALERT", "EMERGENCY"]

CATEGORIZED = "categorized"
UNCATEGORIZED = "uncategorized"
PARSE_ERROR = "parse_error"

_ENTRY = "_entry"

# Candidate JSON paths for each string field; the first path that holds a string is used.
_STRING_FIELDS = {
    "release": [("labels", RELEASE_LABEL)],
    "insert_id": [("insertId",)],
    "severity": [("severity",)],
    "pod_name": [("resource", "labels", "pod_name")],
    "message": [("textPayload",), ("jsonPayload", "message")],
    "timestamp": [("timestamp",)],
    "entry_time": [("timestamp",)],
    "receive_time": [("receiveTimestamp",)],
}
_TIME_FIELDS = ("entry_time", "receive_time")


def _classification_reason(label: str) -> Column:
    labels_type = type_at(_ENTRY, "labels")
    value_type = type_at(_ENTRY, "labels", label)
    return (
        F.when(F.col("category").isNotNull(), "ok")
        .when(F.col(_ENTRY).isNull(), "not_object")
        .when(labels_type.isNull() | (labels_type == "VOID"), "no_labels")
        .when(labels_type != "OBJECT", "bad_labels")
        .when(value_type.isNull(), "no_key")
        .otherwise("no_value")
    )


def _extract_field(name: str, label: str) -> Column:
    if name == "labels":
        return strings_at(_ENTRY, "labels")
    paths = [("labels", label)] if name == "category" else _STRING_FIELDS[name]
    return F.coalesce(*(string_at(_ENTRY, *path) for path in paths))


def _with_entry_and_fields(
    lines: DataFrame, fields: Sequence[str], label: str
) -> DataFrame:
    entries = with_json_object(lines, "raw_line", _ENTRY)
    extracted = with_columns_once(
        entries, **{name: _extract_field(name, label) for name in fields}
    )
    timestamps = {
        name: parse_rfc3339(F.col(name)) for name in fields if name in _TIME_FIELDS
    }
    return with_columns_once(extracted, **timestamps) if timestamps else extracted


def with_fields(
    lines: DataFrame, *fields: str, label: str = CATEGORY_LABEL
) -> DataFrame:
    """Parse each line once and add the named fields, null where a line lacks them. Supports streaming.

    The fields are the strings ``category``, ``release``, ``insert_id``, ``severity``, ``pod_name``,
    ``message`` and ``timestamp``, the timestamps ``entry_time`` and ``receive_time``, and the map ``labels``.
    """
    return _with_entry_and_fields(lines, fields, label).drop(_ENTRY)


def with_file_hour(lines: DataFrame) -> DataFrame:
    """Add ``file_hour``, parsed from ``file_path``, and drop lines whose path has no valid hour."""
    return with_columns_once(lines, file_hour=export_hour("file_path")).filter(
        F.col("file_hour").isNotNull()
    )


def is_error() -> Column:
    """Check whether ``severity`` is ERROR or higher."""
    return F.col("severity").isin(ERROR_SEVERITIES)


def classify(lines: DataFrame, *fields: str, label: str = CATEGORY_LABEL) -> DataFrame:
    """Add ``category``, ``reason`` and ``status``, and any additional ``fields``. Supports streaming.

    A line is ``categorized``, ``uncategorized`` (well-formed, but missing the label) or a ``parse_error``.
    The reasons are, respectively: ``ok``; ``no_labels``, ``no_key`` or ``no_value``; ``not_object`` or ``bad_labels``.
    """
    status = (
        F.when(F.col("reason") == "ok", CATEGORIZED)
        .when(F.col("reason").isin("not_object", "bad_labels"), PARSE_ERROR)
        .otherwise(UNCATEGORIZED)
    )
    entries = _with_entry_and_fields(lines, ["category", *fields], label)
    return (
        with_columns_once(entries, reason=_classification_reason(label))
        .drop(_ENTRY)
        .withColumn("status", status)
    )


def status_counters() -> list[Column]:
    """Return aggregate expressions that count classified lines by status."""
    status_by_alias = {
        "categorized": CATEGORIZED,
        "uncategorized": UNCATEGORIZED,
        "parse_errors": PARSE_ERROR,
    }
    return [
        F.count_if(F.col("status") == status).alias(name)
        for name, status in status_by_alias.items()
    ]


def hourly_status_counts(export: DataFrame, label: str = CATEGORY_LABEL) -> DataFrame:
    """Count lines by status, and distinct categories, for each ``file_hour``."""
    return (
        classify(export, label=label)
        .groupBy("file_hour")
        .agg(
            F.count("*").alias("num_lines"),
            *status_counters(),
            F.count_distinct("category").alias("num_categories")
        )
    )


def hourly_volume(lines: DataFrame) -> DataFrame:
    """Count lines and UTF-8 bytes for each ``category`` and ``file_hour``."""
    return lines.groupBy("category", "file_hour").agg(
        F.count("*").alias("num_lines"),
        F.sum(F.octet_length("raw_line")).alias("num_bytes"),
    )


def replay_volume(
    routed: DataFrame, quarantined: DataFrame, label: str = CATEGORY_LABEL
) -> DataFrame:
    """Like ``hourly_volume``, but count unlabelled routed lines as replayed and give ``quarantined`` a null category."""
    lines = with_fields(
        routed.withColumnRenamed("category", "folder"), "category", label=label
    )
    is_replayed = F.col("folder").isNotNull() & F.col("category").isNull()
    return (
        lines.unionByName(quarantined, allowMissingColumns=True)
        .groupBy("folder", "file_hour")
        .agg(F.count("*"), F.count_if(is_replayed), F.sum(F.octet_length("raw_line")))
        .toDF("category", "file_hour", "num_lines", "replayed_lines", "num_bytes")
    )


def audit_routing(
    export: DataFrame, routed: DataFrame, label: str = CATEGORY_LABEL
) -> DataFrame:
    """Reconcile each category and hour of the export against the ``routed`` lines.

    The ``state`` is ``complete``, ``unrouted``, ``orphaned`` (routed, but not in the export) or ``differs``. Lines
    are compared by an order-independent checksum (the sum of their hashes), so the raw lines are never shuffled.
    """

    def compute_checksums(lines: DataFrame, name: str) -> DataFrame:
        checksum = F.sum(F.xxhash64("raw_line").cast("decimal(19, 0)")).alias("digest")
        return lines.groupBy("category", "file_hour").agg(
            F.struct(F.count("*").alias("lines"), checksum).alias(name)
        )

    expected, actual = F.col("wanted"), F.col("found")
    state = (
        F.when(actual.isNull(), "unrouted")
        .when(expected.isNull(), "orphaned")
        .when(expected == actual, "complete")
        .otherwise("differs")
    )
    return (
        compute_checksums(
            with_fields(export, "category", label=label).dropna(subset="category"),
            "wanted",
        )
        .join(compute_checksums(routed, "found"), ["category", "file_hour"], "full")
        .select(
            "category",
            "file_hour",
            state.alias("state"),
            F.zeroifnull(expected.lines).alias("exported_lines"),
            F.zeroifnull(actual.lines).alias("routed_lines"),
        )
    )


def deduplicate_entries(lines: DataFrame) -> DataFrame:
    """Deduplicate log entries, keeping the line with the lowest ``line_id`` and adding the number of ``copies``.

    The deduplication key is the insert id and timestamp. Lines missing either are never merged.
    """
    has_key = F.col("insert_id").isNotNull() & F.col("timestamp").isNotNull()
    return (
        with_fields(lines, "insert_id", "timestamp")
        .groupBy("insert_id", "timestamp", F.when(~has_key, F.col("line_id")))
        .agg(
            F.min_by(F.struct(*lines.columns), "line_id").alias("first"),
            F.count("*").alias("copies"),
        )
        .select("first.*", "copies")
    )


def recover_categories(lines: DataFrame, label: str = CATEGORY_LABEL) -> DataFrame:
    """Forward-fill each uncategorized line's category from its pod's latest categorized line at or before that time.

    This as-of join is implemented as a running maximum over each pod's lines in time order, which avoids a self-join.
    """
    entries = with_fields(lines, "pod_name", "entry_time", "category", label=label)
    timeline = materialize(
        entries.dropna(subset=["pod_name", "entry_time"])
        .select("line_id", "pod_name", "entry_time", "category")
        .withColumn("orphan", F.col("category").isNull())
    )
    fill_source = F.when(
        ~F.col("orphan"), F.struct("entry_time", "line_id", "category")
    )
    return (
        with_running_aggregates(
            timeline,
            ["pod_name"],
            ["entry_time", "orphan", "line_id"],
            maxima={"donor": fill_source},
        )
        .filter("orphan")
        .select(
            "line_id",
            "pod_name",
            F.col("donor.line_id").alias("donor_line_id"),
            "donor.category",
        )
    )


def infer_category_by_pod(
    uncategorized: DataFrame, lines: DataFrame, label: str = CATEGORY_LABEL
) -> DataFrame:
    """Add ``category`` to ``uncategorized`` rows from their pod's latest categorized row in ``lines`` as of that time.

    Timestamp ties go to the category that sorts last. The category is null if there is no matching line.
    """
    key_cols = ["pod_name", "entry_time"]
    categorized = (
        with_fields(lines.select("raw_line"), *key_cols, "category", label=label)
        .drop("raw_line")
        .dropna()
    )
    timeline = with_fields(uncategorized, *key_cols).unionByName(
        categorized.distinct(), allowMissingColumns=True
    )
    timeline = materialize(timeline.withColumn("orphan", F.col("category").isNull()))
    has_key = F.col("pod_name").isNotNull() & F.col("entry_time").isNotNull()
    fill_source = F.when(~F.col("orphan"), F.struct("entry_time", "category"))
    filled = with_running_aggregates(
        timeline.filter(has_key),
        ["pod_name"],
        ["entry_time", "orphan"],
        maxima={"donor": fill_source},
    )
    null_key_rows = timeline.filter(~has_key).select(*uncategorized.columns, "category")
    return (
        filled.filter("orphan")
        .select(*uncategorized.columns, "donor.category")
        .unionByName(null_key_rows)
    )


def label_census(lines: DataFrame, label: str = CATEGORY_LABEL) -> DataFrame:
    """Profile each label key: its coverage, its cardinality and how many uncategorized lines it could categorize."""
    return (
        with_fields(lines, "labels", "category", label=label)
        .select("category", F.explode("labels").alias("label_key", "value"))
        .groupBy("label_key")
        .agg(
            F.count("*").alias("num_lines"),
            F.count("value").alias("string_lines"),
            F.count_distinct("value").alias("num_values"),
            F.count_if(F.col("category").isNull()).alias("uncategorized_lines"),
        )
    )


def export_lag(export: DataFrame) -> DataFrame:
    """Count each hour's entries by their lag from entry hour to file hour, with the cumulative share arrived."""
    hours_late = period_number("file_hour", HOUR) - period_number("entry_time", HOUR)
    hour_window = Window.partitionBy("entry_hour")
    cumulative_lines = F.sum("num_lines").over(hour_window.orderBy("hours_late"))
    return (
        with_fields(export, "entry_time")
        .dropna(subset="entry_time")
        .groupBy(
            period_start("entry_time", HOUR).alias("entry_hour"),
            hours_late.alias("hours_late"),
        )
        .agg(F.count("*").alias("num_lines"))
        .withColumn(
            "share_arrived", cumulative_lines / F.sum("num_lines").over(hour_window)
        )
    )


def sample_per_category(
    lines: DataFrame, size: int = 20, seed: int = 0, label: str = CATEGORY_LABEL
) -> DataFrame:
    """Return a uniform, deterministic sample of ``size`` lines from each category, with the category's line count.

    The lines with the lowest seeded hash of ``line_id`` are selected. Sampling runs on ids only; the text is
    joined back afterwards for just the sampled rows.
    """
    categorized = with_fields(lines, "category", label=label).dropna(subset="category")
    ids = materialize(categorized.select("line_id", "category"))
    sampled_ids = top_n_per_group(
        ids, ["category"], [F.xxhash64("line_id", F.lit(seed)), "line_id"], size
    )
    category_counts = ids.groupBy("category").agg(F.count("*").alias("category_lines"))
    return (
        lines.select("line_id", "raw_line")
        .join(
            broadcast_if_small(sampled_ids.join(category_counts, "category")), "line_id"
        )
        .select("line_id", "category", "raw_line", "category_lines")
    )
