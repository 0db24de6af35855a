"""Query plans for service discovery and registry maintenance."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.jobs import registry as jobs
from siftwell.jobs.discovery import list_categories, read_categories
from siftwell.operators.registry import drift
from siftwell.plans.shared_sql import LOGS_CTE, REGISTRY_CTE, unnest_names
from siftwell.sources import tables
from siftwell.sources.sandbox import Sandbox
from siftwell.sources.snapshot import Snapshot
from siftwell.streaming.runner import Run, monitor_query


def discover_categories(
    spark: SparkSession, folder: str, day: str = "2021/04/09"
) -> DataFrame:
    """Write one day's service list and return it with that day's uncategorized line and parse error counts."""
    with Sandbox(spark, folder) as sandbox:
        sandbox.restore_logs()
        sandbox.ensure_folder(f"{sandbox.log_export}/{day}")
        result = list_categories(
            spark, f"{sandbox.log_export}/{day}/*.json", sandbox.output
        )
        return read_categories(spark, sandbox.output).select(
            "category",
            F.lit(result.uncategorized).cast("bigint").alias("uncategorized_lines"),
            F.lit(result.parse_errors).cast("bigint").alias("parse_errors"),
        )


DISCOVER_CATEGORIES_SQL = rf"""
WITH {LOGS_CTE},
day AS (SELECT * FROM logs WHERE regexp_full_match(file_path, 'stdout/2021/04/09/[^/]*\.json'))
SELECT DISTINCT category,
       (SELECT count(*) FROM day WHERE status = 'uncategorized') AS uncategorized_lines,
       (SELECT count(*) FROM day WHERE status = 'parse_error') AS parse_errors
FROM day
WHERE category IS NOT NULL
"""


def merge_categories(
    spark: SparkSession, folder: str, staged_name: str = "categories-2021-04-08-17.txt"
) -> DataFrame:
    """Merge one staged list into the registry, delete the list, and return the updated registry."""
    with Sandbox(spark, folder) as sandbox:
        sandbox.restore_lists()
        return jobs.merge_staged(
            spark, sandbox.lists, staged_name, retire=sandbox.remove
        )


MERGE_CATEGORIES_SQL = rf"""
WITH {REGISTRY_CTE},
staged AS (SELECT category FROM listed WHERE regexp_full_match(object_name, 'categories-2021-04-08-17\.txt[^/]*'))
SELECT category, category NOT IN (FROM registry) AS is_new FROM (FROM registry UNION FROM staged)
"""


def registry_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Merge and delete all pending hourly lists from earlier runs, and return the updated registry."""
    with Sandbox(spark, folder) as sandbox:
        sandbox.restore_lists()
        return jobs.merge_all_staged(spark, sandbox.lists, retire=sandbox.remove)


REGISTRY_CATCH_UP_SQL = rf"""
WITH {REGISTRY_CTE},
dated AS (
    SELECT category,
           try_strptime(regexp_extract(object_name, '^categories-(\d{{4}}(-\d\d){{3}})\.txt[^/]*$', 1), '%Y-%m-%d-%H')
               AS hour
    FROM listed
),
staged AS (
    SELECT category, count(DISTINCT hour) AS hours, min(hour) AS first_staged
    FROM dated WHERE hour IS NOT NULL GROUP BY category
)
SELECT category, registry.category IS NULL AS is_new, coalesce(hours, 0) AS staged_hours, first_staged
FROM registry FULL JOIN staged USING (category)
"""


HOURLY_CATEGORY_UPDATE_SQL = f"""
WITH {LOGS_CTE}, {REGISTRY_CTE},
found AS (SELECT {unnest_names("category")} AS category FROM logs WHERE file_hour = TIMESTAMP '2021-04-09 19:00:00')
SELECT category, category NOT IN (FROM registry) AS is_new FROM (FROM registry UNION FROM found)
"""


def registry_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the registry with the logs and classify each service as unregistered, idle or active."""
    snapshot = Snapshot(spark, folder)
    return drift(snapshot.registry(), snapshot.exported_lines())


_CATEGORY_STATS_CTE = """
sightings AS (
    SELECT category, count(*) AS lines, min(file_hour) AS first_hour, max(file_hour) AS last_hour
    FROM logs WHERE category IS NOT NULL AND file_hour IS NOT NULL GROUP BY category
)"""

REGISTRY_DRIFT_SQL = f"""
WITH {LOGS_CTE}, {REGISTRY_CTE}, {_CATEGORY_STATS_CTE}
SELECT category,
       CASE WHEN lines IS NULL THEN 'idle' WHEN registry.category IS NULL THEN 'unregistered' ELSE 'active' END
           AS state,
       coalesce(lines, 0) AS num_lines, first_hour, last_hour
FROM registry FULL JOIN sightings USING (category)
"""


STREAM_CATEGORY_REGISTRY_SQL = f"""
WITH {LOGS_CTE}, {REGISTRY_CTE}, {_CATEGORY_STATS_CTE}
SELECT category, registry.category IS NULL AS is_new, first_hour, last_hour
FROM registry FULL JOIN sightings USING (category)
"""
