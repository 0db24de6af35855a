"""Queries for classifying, cleaning and profiling log lines."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from siftwell.jobs import logs as jobs
from siftwell.models.classifier import predict_categories
from siftwell.models.templates import assign_templates
from siftwell.operators import logs
from siftwell.plans.shared_sql import LOGS_CTE
from siftwell.sources.sandbox import Sandbox
from siftwell.sources.snapshot import Snapshot


def logs_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's status and service, or the reason it could not be categorized."""
    return logs.classify(Snapshot(spark, folder).log_lines()).select(
        "line_id", "status", "reason", "category"
    )


LOGS_CLASSIFY_SQL = (
    f"WITH {LOGS_CTE} SELECT line_id, status, reason, category FROM logs"
)


def logs_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count categorized, uncategorized and malformed lines per export hour."""
    return logs.hourly_status_counts(Snapshot(spark, folder).exported_lines())


LOGS_STATUS_COUNTS_SQL = f"""
WITH {LOGS_CTE}
SELECT file_hour, count(*) AS num_lines, count(category) AS categorized,
       count(*) FILTER (status = 'uncategorized') AS uncategorized,
       count(*) FILTER (status = 'parse_error') AS parse_errors, count(DISTINCT category) AS num_categories
FROM logs
WHERE file_hour IS NOT NULL
GROUP BY file_hour
"""


def logs_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate redelivered log entries and return the remaining lines."""
    with Sandbox(spark, folder) as sandbox:
        return jobs.deduplicate(sandbox.snapshot.log_lines(), sandbox.output).drop(
            "raw_line"
        )


LOGS_DEDUPE_SQL = f"""
WITH {LOGS_CTE}
SELECT min(line_id) AS line_id, arg_min(file_path, line_id) AS file_path, count(*) AS copies
FROM logs
WHERE insert_id IS NOT NULL AND time_text IS NOT NULL
GROUP BY insert_id, time_text
UNION ALL
SELECT line_id, file_path, 1 FROM logs WHERE insert_id IS NULL OR time_text IS NULL
"""


def logs_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write categorized lines to a typed table organized by day and service, and read it back."""
    with Sandbox(spark, folder) as sandbox:
        jobs.store_entries(sandbox.snapshot.log_lines(), sandbox.table)
        return jobs.read_log_table(spark, sandbox.table).drop("day")


LOGS_TO_TABLE_SQL = f"""
WITH {LOGS_CTE}
SELECT line_id, category, entry_time, receive_time, insert_id, severity, pod_name, message
FROM logs
WHERE category IS NOT NULL
"""


def logs_recover_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return uncategorized lines with the service forward-filled from their pod's last categorized entry."""
    return logs.recover_categories(Snapshot(spark, folder).log_lines())


LOGS_RECOVER_CATEGORY_SQL = f"""
WITH {LOGS_CTE},
orphans AS (SELECT * FROM logs WHERE category IS NULL AND pod_name IS NOT NULL AND entry_time IS NOT NULL),
donors AS (
    SELECT pod_name, entry_time, max(line_id) AS donor_line_id, arg_max(category, line_id) AS category
    FROM timed GROUP BY pod_name, entry_time
)
SELECT orphans.line_id, orphans.pod_name, donor_line_id, donors.category
FROM orphans ASOF LEFT JOIN donors ON orphans.pod_name = donors.pod_name AND orphans.entry_time >= donors.entry_time
"""


def log_label_census(spark: SparkSession, folder: str) -> DataFrame:
    """Profile log label keys and their coverage, to help choose a categorization key."""
    return logs.label_census(Snapshot(spark, folder).log_lines())


LOG_LABEL_CENSUS_SQL = f"""
WITH {LOGS_CTE},
keyed AS (
    SELECT category, entry, unnest(list_distinct(json_keys(entry, '$.labels'))) AS label_key
    FROM logs WHERE json_type(entry, '$.labels') = 'OBJECT'
),
valued AS (
    SELECT *, '/labels/' || replace(replace(label_key, '~', '~0'), '/', '~1') AS pointer,
           CASE WHEN json_type(entry, pointer) = 'VARCHAR' THEN entry ->> pointer END AS label_value
    FROM keyed
)
SELECT label_key, count(*) AS num_lines, count(label_value) AS string_lines,
       count(DISTINCT label_value) AS num_values, count(*) - count(category) AS uncategorized_lines
FROM valued
GROUP BY label_key
"""


def log_export_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Count each hour's entries by export lag, to determine when its late-arriving data is complete."""
    return logs.export_lag(Snapshot(spark, folder).exported_lines())


LOG_EXPORT_LAG_SQL = f"""
WITH {LOGS_CTE},
counts AS (
    SELECT date_trunc('hour', entry_time) AS entry_hour,
           date_diff('hour', date_trunc('hour', entry_time), file_hour) AS hours_late, count(*) AS num_lines
    FROM logs WHERE entry_time IS NOT NULL AND file_hour IS NOT NULL GROUP BY ALL
)
SELECT *, sum(num_lines) OVER (same_hour ORDER BY hours_late) / sum(num_lines) OVER same_hour AS share_arrived
FROM counts
WINDOW same_hour AS (PARTITION BY entry_hour)
"""


def logs_sample_per_service(
    spark: SparkSession, folder: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of twenty lines per service."""
    return logs.sample_per_category(Snapshot(spark, folder).log_lines(), seed=seed)


LINE_IDS_BY_SERVICE_SQL = f"""
WITH {LOGS_CTE}
SELECT category, list(line_id ORDER BY line_id) FROM logs WHERE category IS NOT NULL GROUP BY category
"""


def predict_log_category(
    spark: SparkSession,
    folder: str,
    train_before: datetime = datetime(2021, 4, 9, 21, tzinfo=UTC),
) -> DataFrame:
    """Predict the service from the message for each line that is uncategorized or later than the training period."""
    return predict_categories(Snapshot(spark, folder).log_lines(), train_before).lines


def mine_log_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Match each line to one of its service's log templates and extract the template parameters."""
    return assign_templates(Snapshot(spark, folder).log_lines())


LINE_MESSAGES_SQL = f"WITH {LOGS_CTE} SELECT line_id, if(entry IS NULL, raw_line, coalesce(message, '')) FROM logs"
