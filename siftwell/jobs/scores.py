"""Jobs that load and maintain the hourly score table."""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.functions import times
from siftwell.functions.columns import with_columns_once
from siftwell.hours import ONE_DAY, HourRange, format_day, try_parse_day
from siftwell.jobs.bookkeeping import split_backfill_range, iter_pending_steps
from siftwell.operators import scores
from siftwell.session import materialize
from siftwell.sources import tables
from siftwell.sources.archive import ReviewArchive
from siftwell.sources.table import Change, Table

log = logging.getLogger(__name__)

MatchMode = Literal["hour_of_day", "post_time"]


def _get_day_folders(hour: HourRange, match: MatchMode) -> list[str]:
    if match not in get_args(MatchMode):
        raise ValueError(f"match must be one of {get_args(MatchMode)}, not {match!r}")
    days = (
        [hour.first_day, hour.first_day + ONE_DAY]
        if match == "post_time"
        else [hour.first_day]
    )
    return [format_day(day) for day in days]


def score_hour(
    archive: ReviewArchive, hour: HourRange, match: MatchMode = "hour_of_day"
) -> DataFrame:
    """Compute the review count and mean score per URL for one hour.

    ``hour_of_day`` selects reviews in the hour's day partition that were posted at that hour on any date.
    ``post_time`` selects reviews posted within that exact hour, and also scans the next day's partition.
    """
    reviews = archive.read_by_day(_get_day_folders(hour, match))
    if match == "post_time":
        return scores.scores_for_posting_hour(reviews, hour)
    # An hour-of-day predicate cannot be pushed down to Parquet, but one excluding the same day's other hours can.
    pushdown_filter = scores.posted_in(hour) | ~scores.posted_in(
        HourRange.whole_days(hour.first_day, hour.first_day)
    )
    valid_df = scores.filter_valid_reviews(reviews.filter(pushdown_filter))
    return scores.scores_by_folder_hour(
        valid_df.filter(times.hour_of_day(scores.posted_at()) == hour.start.hour)
    )


def _overwrite_hours(
    table: Table,
    hours: HourRange,
    scores_df: DataFrame,
    days: Iterable[date] | None = None,
) -> None:
    """Overwrite the given hours with ``scores_df``. If ``days`` is given, only rows on those days are replaced."""
    base_version = table.current()
    days = map(date.fromisoformat, base_version.folders) if days is None else days
    partitions = [day.isoformat() for day in days if hours.touches(day)]
    unchanged_df = table.read(partitions, base_version).filter(
        ~hours.holds(F.col("date"))
    )
    table.rewrite(
        base_version,
        partitions,
        unchanged_df.unionByName(scores_df.select(*unchanged_df.columns)),
    )


def load_hour(
    spark: SparkSession,
    archive_root: str,
    date: str,
    hour_of_day: int,
    output_table: str,
    match: MatchMode = "hour_of_day",
    append: bool = False,
    logged_urls: int = 30,
) -> None:
    """Score one hour of the archive and overwrite that hour's rows, or append to them if ``append`` is set.

    If the archive has no partition for the hour, existing rows are kept: they may be the only record of those reviews.
    ``output_table`` is a catalog table name or a path. The top ``logged_urls`` URLs by review count are also logged.
    """
    hour = HourRange.one_hour(date, hour_of_day)
    table = tables.hourly_scores(spark, output_table)
    archive = ReviewArchive(spark, archive_root)
    scores_df = score_hour(archive, hour, match)
    if append or set(archive.days()).isdisjoint(_get_day_folders(hour, match)):
        table.append(scores_df)
    else:
        _overwrite_hours(table, hour, scores_df)
    if log.isEnabledFor(logging.INFO):
        stored_df = table.read([hour.first_day.isoformat()]).filter(
            hour.holds(F.col("date"))
        )
        total = stored_df.count()
        top_rows = stored_df.orderBy(F.desc("num_reviews"), "url").take(logged_urls)
        log.info(
            "The table has %d rows for %s, of which %d are not logged",
            total,
            hour.start,
            total - len(top_rows),
        )
        for row in top_rows:
            log.info(
                "%r: %d reviews, mean %.3f", row.url, row.num_reviews, row.avg_score
            )


def catch_up(
    spark: SparkSession,
    archive_root: str,
    hours: HourRange,
    output_table: str,
    progress: str | None = None,
    days_per_step: int = 7,
) -> None:
    """Backfill a range of hours. Equivalent to ``load_hour`` for each hour, but reads each day partition only once."""
    archive = ReviewArchive(spark, archive_root)
    table = tables.hourly_scores(spark, output_table)
    days = list(filter(None, map(try_parse_day, archive.days())))
    for step in iter_pending_steps(
        spark, split_backfill_range(hours, days, days_per_step), progress
    ):
        reviews = archive.read_by_day([format_day(day) for day in step.days()])
        # Pushing the range filter below the aggregation would parse the partition date twice per review.
        scores_df = with_columns_once(
            scores.scores_by_folder_hour(reviews), date=F.col("date")
        )
        _overwrite_hours(table, step, scores_df.filter(step.holds(F.col("date"))), days)
        log.info("Loaded %s", step)
    table.create()


def rescore_days(
    spark: SparkSession, archive_root: str, days: Sequence[str], output_table: str
) -> None:
    """Recompute every hour of the given YYYYMMDD day partitions, e.g. after a stream has appended to them."""
    table = tables.hourly_scores(spark, output_table)
    archive = ReviewArchive(spark, archive_root)
    archived_days = sorted(set(days) & set(archive.days()))
    scores_df = scores.scores_by_folder_hour(archive.read_by_day(archived_days))
    table.rewrite(
        table.current(),
        [date.fromisoformat(day).isoformat() for day in archived_days],
        scores_df,
    )


def replace_hours(
    spark: SparkSession,
    archive_root: str,
    hours: HourRange,
    output_table: str,
    filed_within_days: int | None = None,
) -> None:
    """Recompute a range of hours by post time. Existing rows are removed even for hours that no longer have reviews.

    A review may be archived on any day, so all partitions are scanned, with the range filter pushed down to Parquet.
    If reviews are known to be archived within ``filed_within_days`` of their post time, other partitions are not listed.
    """
    days = None
    if filed_within_days is not None:
        margin = ONE_DAY * filed_within_days
        days = [
            format_day(day)
            for day in HourRange(hours.start - margin, hours.end + margin).days()
        ]
    reviews = (
        ReviewArchive(spark, archive_root).read(days).filter(scores.posted_in(hours))
    )
    _overwrite_hours(
        tables.hourly_scores(spark, output_table),
        hours,
        scores.scores_by_post_hour(reviews),
    )


def merge_reviews(reviews: DataFrame, output_table: str, batch_name: str) -> bool:
    """Merge reviews into the stored counts and means for the hours in which they were posted.

    Each ``batch_name`` is applied only once; a retry returns False. Rows with the same URL and hour are
    aggregated together, so run ``repair`` first if reruns have appended duplicates.
    """
    table = tables.hourly_scores(reviews.sparkSession, output_table)
    was_merged = table.merge(scores.scores_by_post_hour(reviews), Change(batch_name))
    log.info(
        "Batch %s %s",
        batch_name,
        "is merged" if was_merged else "had been merged before",
    )
    return was_merged


@dataclass(frozen=True)
class RepairResult:
    """The number of rows removed by a repair, and the retained rows."""

    rows_removed: int
    kept: DataFrame


def repair(spark: SparkSession, output_table: str) -> RepairResult:
    """Deduplicate the table to one valid row per URL and hour. ``kept`` includes the version count for each key."""
    table = tables.hourly_scores(spark, output_table)
    base_version = table.current()
    original_df = table.read(version=base_version)
    deduped_df = materialize(scores.deduplicate_scores(original_df))
    table.rewrite(base_version, base_version.folders, deduped_df)
    repaired_df = table.read()
    rows_removed = original_df.count() - repaired_df.count()
    log.info("Removed %d rows from %s", rows_removed, output_table)
    dedup_stats = deduped_df.select("url", "date", "versions", "conflicting")
    return RepairResult(
        rows_removed,
        repaired_df.join(dedup_stats, ["url", "date"], "left").select(
            *deduped_df.columns
        ),
    )
