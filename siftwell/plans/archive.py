"""Maintenance and data quality checks for the review archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions.paths import archive_day
from siftwell.jobs import archive as jobs
from siftwell.operators.archive import audit_days, summarize_days
from siftwell.plans.shared_sql import REVIEWS_CTE
from siftwell.session import create_literal_frame
from siftwell.sources.sandbox import Sandbox
from siftwell.sources.snapshot import Snapshot


def archive_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the archive and return each day's control totals, with file counts before and after compaction."""
    with Sandbox(spark, folder) as sandbox:
        archive = sandbox.restore_archive_files()
        report = jobs.compact(spark, sandbox.archive, retire=sandbox.remove)
        # Count the original files in the snapshot, because a large file is restored as multiple part files.
        snapshot_by_day = sandbox.snapshot.archived_reviews().groupBy(
            archive_day("file_path").alias("day")
        )
        files_before = snapshot_by_day.agg(
            F.count_distinct("file_path").alias("files_before")
        )
        files_after = create_literal_frame(
            spark,
            [(result.day, result.files_after) for result in report],
            "day string, files_after bigint",
        )
        return (
            summarize_days(archive.read_by_day())
            .drop("avg_score")
            .join(files_before, "day")
            .join(files_after, "day")
        )


ARCHIVE_CONTROL_TOTALS_SQL = """
SELECT split_part(file_path, '/', 1) AS day, count(*) AS num_rows, count(DISTINCT url) AS num_urls,
       sum(score) FILTER (isfinite(score)) AS total_score, min(processing_time) AS first_processed,
       max(processing_time) AS last_processed, count(DISTINCT file_path) AS files_before
FROM review_archive
GROUP BY day
"""


def archive_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls, invalid scores, reviews posted on a different day and empty windows for each archive day."""
    return audit_days(Snapshot(spark, folder).windowed_reviews())


ARCHIVE_AUDIT_SQL = r"""
WITH filed AS (
    SELECT *, try_strptime(file_path[:21], '%Y%m%d/reviews-%H%M') AS window_start,
           epoch_us(date_trunc('day', window_start)::TIMESTAMP) // 1000 AS midnight
    FROM review_archive
    WHERE regexp_full_match(file_path, '\d{8}/reviews-\d{4}\.\d\d')
)
SELECT file_path[:8] AS day, count(*) AS num_rows,
       count(*) - count(url) AS null_urls, count(*) - count(score) AS null_scores,
       count(*) - count(post_time) AS null_post_times,
       count(*) FILTER (score * 2 NOT IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)) AS odd_scores,
       count(*) FILTER (post_time < midnight) AS posted_earlier,
       count(*) FILTER (post_time >= midnight + 86400000) AS posted_later,
       96 - count(DISTINCT time_bucket(INTERVAL 15 MINUTES, window_start)) AS empty_windows
FROM filed
WHERE window_start IS NOT NULL
GROUP BY day
"""


def archive_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate reviews into a new archive and return each with its original number of copies."""
    with Sandbox(spark, folder) as sandbox:
        return jobs.deduplicate(sandbox.snapshot.archived_reviews(), sandbox.archive)


ARCHIVE_DEDUPE_SQL = f"""
WITH {REVIEWS_CTE}
SELECT url, score, post_time, processing_time, file_path, count(*) OVER same_review AS copies
FROM reviews
WINDOW same_review AS (PARTITION BY url, score, post_time)
QUALIFY row_number() OVER (same_review ORDER BY processing_time, file_path) = 1
"""
