"""Maintenance jobs for the review archive. Do not run them concurrently on the same day partition."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell import schemas
from siftwell.functions.paths import archive_day
from siftwell.jobs.bookkeeping import retire_files
from siftwell.operators.archive import deduplicate_reviews
from siftwell.session import materialize
from siftwell.sources.archive import DayFiles, ReviewArchive
from siftwell.sources.files import RetireCallback

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompactionResult:
    """Live file counts for a day partition before and after compaction."""

    day: str
    files_before: int
    files_after: int


@dataclass(frozen=True)
class RetypeResult:
    """A day partition's total row count and the number of rows whose score was stored as an integer."""

    day: str
    num_rows: int
    integer_rows: int


def _read_live_reviews(
    archive: ReviewArchive, files: Mapping[str, DayFiles]
) -> DataFrame:
    return archive.read_paths(
        [path for day_files in files.values() for path in day_files.live], exact=True
    )


def _retire_replaced_files(
    archive: ReviewArchive, files: Mapping[str, DayFiles], retire: RetireCallback | None
) -> None:
    retire_files(
        [
            f"{archive.root}/{path}"
            for day_files in files.values()
            for path in day_files.replaced
        ],
        retire,
    )


def compact(
    spark: SparkSession,
    archive_root: str,
    days: Sequence[str] | None = None,
    retire: RetireCallback | None = None,
) -> list[CompactionResult]:
    """Compact the window files of the given days (default: all) into a few large files sorted by post time.

    Each day partition switches to its new files atomically, and only if the row count matches and the file count
    drops. The old files are then passed to ``retire``. Days with no new data since their last compaction are skipped.
    """
    archive = ReviewArchive(spark, archive_root)
    before = archive.files(days)
    uncompacted = {
        day: day_files
        for day, day_files in before.items()
        if not day_files.is_compact()
    }
    if uncompacted:
        reviews = _read_live_reviews(archive, uncompacted)
        archive.rewrite(
            reviews,
            uncompacted,
            dict(reviews.groupBy("day").count().collect()),
            only_if_fewer=True,
        )
    after = archive.files(days)
    _retire_replaced_files(archive, after, retire)
    results = [
        CompactionResult(day, len(day_files.live), len(after[day].live))
        for day, day_files in before.items()
    ]
    log.info("Compacted: %s", results)
    return results


def unify_types(
    spark: SparkSession,
    archive_root: str,
    days: Sequence[str] | None = None,
    retire: RetireCallback | None = None,
) -> list[RetypeResult]:
    """Rewrite any of the given days (default: all) that contain files not matching the declared schema.

    This is optional, but saves readers from inspecting every file. The job fails if a value does not fit its
    declared type.
    """
    archive = ReviewArchive(spark, archive_root)
    files = archive.files(days)
    types = F.col("stored_types")
    aggs = (
        F.count("*"),
        F.count_if(types.rlike(r"score:\w*int")),
        F.every(types == schemas.REVIEW.simpleString()),
    )
    day_stats = _read_live_reviews(archive, files).groupBy("day").agg(*aggs).collect()
    row_counts = {
        day: num_rows
        for day, num_rows, _, matches_schema in day_stats
        if not matches_schema
    }
    if mismatched := {day: files[day] for day in row_counts}:
        archive.rewrite(_read_live_reviews(archive, mismatched), mismatched, row_counts)
    _retire_replaced_files(archive, archive.files(days), retire)
    log.info("Rewritten with the declared schema: %s", sorted(mismatched))
    return [
        RetypeResult(day, num_rows, integer_rows)
        for day, num_rows, integer_rows, _ in sorted(day_stats)
    ]


def deduplicate(reviews: DataFrame, output_root: str) -> DataFrame:
    """Write deduplicated reviews to a new archive, then read it back with each review's ``copies`` count.

    ``file_path`` must be relative to the source archive root. Each review keeps the day partition of its retained copy.
    """
    deduplicated_df = materialize(deduplicate_reviews(reviews))
    archive = ReviewArchive(reviews.sparkSession, output_root)
    archive.add_days(
        deduplicated_df.withColumn("day", archive_day("file_path")), load="distinct"
    )
    return archive.read().join(deduplicated_df, schemas.REVIEW.names, "left")
