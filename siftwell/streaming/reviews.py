"""Streaming jobs that process review deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siftwell import schemas
from siftwell.functions.times import add_seconds, hour_label, period_start, utc_date
from siftwell.hours import format_day
from siftwell.jobs.bookkeeping import ObservedMetrics
from siftwell.jobs.messages import write_rejects
from siftwell.operators import lateness, windows
from siftwell.operators.archive import ARCHIVE_WINDOW_SECONDS
from siftwell.operators.messages import parse_reviews, rejected_messages
from siftwell.operators.scores import scores_by_post_hour
from siftwell.operators.windows import STATS_WINDOW_SECONDS
from siftwell.session import cached, materialize, shuffle_partitions, temporary_settings
from siftwell.sources import tables
from siftwell.sources.archive import DEFAULT_SHARDS, ReviewArchive
from siftwell.sources.files import (
    FILE_OPTIONS,
    FileStore,
    read_partitioned,
    write_partitions,
)
from siftwell.sources.table import Change
from siftwell.streaming.runner import Run, start_incremental_aggregation, for_each_batch

GRACE_SECONDS = 60

_ARCHIVED_DAYS = "archived-days"

# Keep unbounded state on executor disks with RocksDB, and checkpoint only each batch's changelog.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def start_review_job(
    messages: DataFrame,
    run: Run,
    archive_root: str | None = None,
    output_table: str | None = None,
    quarantine: str | None = None,
    stats_window_seconds: int = STATS_WINDOW_SECONDS,
    archive_window_seconds: int = ARCHIVE_WINDOW_SECONDS,
    num_shards: int = DEFAULT_SHARDS,
    strict: bool = False,
) -> StreamingQuery:
    """Write to the archive, the window statistics table, or both, from a single read of the topic.

    Every valid delivery is included, however late. Both sinks get the same batches under one checkpoint, so they
    stay consistent even after a failure between the two writes. Invalid deliveries go to ``quarantine``
    if given, and fail the job if ``strict`` is set. ``output_table`` is a catalog table name or a path.
    """
    if not (archive_root or output_table):
        raise ValueError("give an archive root, an output table or both")
    if min(stats_window_seconds, archive_window_seconds, num_shards) < 1:
        raise ValueError("window lengths and the number of shards must be positive")
    spark = messages.sparkSession
    archive = ReviewArchive(spark, archive_root) if archive_root else None
    table = tables.window_stats(spark, output_table) if output_table else None
    checkpoint_store = FileStore(spark, run.checkpoint)
    if table:
        table.create()

    def write_to_sinks(deliveries: DataFrame, change: Change) -> None:
        if archive:
            days = F.collect_set(
                utc_date(period_start("publish_time", archive_window_seconds))
            ).alias("days")
            metrics = ObservedMetrics(deliveries, days)
            archive.add_windows(
                metrics.frame, str(change), archive_window_seconds, num_shards
            )
            for day in metrics.counts()["days"]:
                checkpoint_store.ensure_folder(
                    f"{run.checkpoint}/{_ARCHIVED_DAYS}/{format_day(day)}"
                )
        if table:
            table.merge(windows.window_stats(deliveries, stats_window_seconds), change)

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        if quarantine:
            write_rejects(rejected_messages(batch_df), quarantine, str(change))
        deliveries = parse_reviews(batch_df, strict)
        if archive and table:
            with cached(deliveries):
                write_to_sinks(deliveries, change)
        else:
            write_to_sinks(deliveries, change)

    return for_each_batch(messages, run, process_batch)


def archived_days(spark: SparkSession, checkpoint: str) -> list[str]:
    """Return the archive days written to by the review job with this checkpoint, as YYYYMMDD."""
    return FileStore(spark, checkpoint).folders(f"{checkpoint}/{_ARCHIVED_DAYS}")


def start_closed_windows(
    messages: DataFrame,
    run: Run,
    output: str,
    window_seconds: int = STATS_WINDOW_SECONDS,
    grace_seconds: int = GRACE_SECONDS,
    catalog: bool = False,
) -> StreamingQuery:
    """Append each window's statistics once, when the watermark has passed it, for consumers that tail a table.

    Late deliveries for emitted windows are dropped, and the latest windows stay open until newer data arrives.
    The watermark starts at the Unix epoch. ``output`` is a Parquet folder, or a table name if ``catalog`` is set.
    """
    deliveries = parse_reviews(messages).withWatermark(
        "publish_time", f"{grace_seconds} seconds"
    )
    writer = run.configure(
        windows.window_stats(deliveries, window_seconds).writeStream.outputMode(
            "append"
        )
    )
    return (
        writer.toTable(output)
        if catalog
        else writer.options(**FILE_OPTIONS).start(output, "parquet")
    )


def start_punctual_stats(
    messages: DataFrame,
    run: Run,
    output_table: str,
    late_output: str,
    window_seconds: int = STATS_WINDOW_SECONDS,
    grace_seconds: int = GRACE_SECONDS,
) -> StreamingQuery:
    """Maintain window statistics that are final once a window closes, and route late deliveries to ``late_output``.

    Batches must arrive in ``receive_time`` order. Window closing times are committed atomically with the
    statistics, so a replayed batch marks the same deliveries as late.
    """
    table = tables.punctual_stats(messages.sparkSession, output_table)

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        version = table.current()
        if version.includes(change):
            return
        with cached(parse_reviews(batch_df)) as deliveries:
            prior_closings = version.notes.get("closings", [])
            closings = materialize(
                lateness.closing_times(
                    deliveries, window_seconds, [grace_seconds], prior_closings
                )
            )
            flagged_df = lateness.mark_late(deliveries, closings, window_seconds)
            late_df = flagged_df.filter("late").select(
                *schemas.DELIVERED_REVIEW.names, F.lit(str(change)).alias("load")
            )
            write_partitions(late_df, late_output, ["load"])
            metadata = {"closings": lateness.latest_closings(closings)}
            table.merge(lateness.punctual_stats(flagged_df), change, metadata)

    return for_each_batch(messages, run, process_batch)


def read_late_deliveries(spark: SparkSession, late_output: str) -> DataFrame:
    """Read the late deliveries written by ``start_punctual_stats``."""
    return read_partitioned(spark, late_output, schemas.DELIVERED_REVIEW)


def start_distinct_messages(
    messages: DataFrame, run: Run, output: str, state_partitions: int | None = None
) -> StreamingQuery:
    """Deduplicate by message ID, keeping the first valid delivery no matter how late a duplicate arrives.

    The state store tracks the first and last batch of each message, with no TTL. A batch looks up only its own
    IDs, regardless of their age or order, and never reads earlier output. ``state_partitions`` is fixed on the
    first run and defaults to the number of shuffle partitions.
    """
    deliveries = parse_reviews(messages).withColumn("batch", F.current_timestamp())
    delivery = F.struct(
        "batch", "receive_time", "publish_time", "url", "score", "post_time"
    )
    state_df = deliveries.groupBy("message_id").agg(
        F.min(delivery).alias("first"), F.max("batch").alias("last_batch")
    )
    first_seen_df = state_df.filter(F.col("first.batch") == F.col("last_batch")).select(
        "message_id", "first.*"
    )

    def process_batch(batch_df: DataFrame, change: Change) -> None:
        output_df = batch_df.select(
            *schemas.DELIVERED_REVIEW.names, F.lit(str(change)).alias("load")
        )
        write_partitions(output_df, output, ["load"])

    spark = messages.sparkSession
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(
            state_partitions or shuffle_partitions(spark)
        )
    }
    with temporary_settings(spark, _ROCKSDB_STATE_SETTINGS | shuffle_settings):
        return for_each_batch(first_seen_df, run, process_batch, "update")


def read_distinct_messages(spark: SparkSession, output: str) -> DataFrame:
    """Read the deduplicated deliveries written by ``start_distinct_messages``."""
    return read_partitioned(spark, output, schemas.DELIVERED_REVIEW)


def start_hourly_scores(
    messages: DataFrame, run: Run, output_table: str
) -> StreamingQuery:
    """Maintain the hourly score table, aggregating reviews by the hour they were posted, regardless of age."""
    table = tables.hourly_scores(messages.sparkSession, output_table)
    return start_incremental_aggregation(
        parse_reviews(messages), run, table, scores_by_post_hour
    )


def start_sliding_stats(
    messages: DataFrame,
    run: Run,
    output_table: str,
    window_seconds: int = 900,
    slide_seconds: int = 300,
) -> StreamingQuery:
    """Maintain statistics over sliding windows that start every ``slide_seconds``."""
    return start_incremental_aggregation(
        parse_reviews(messages),
        run,
        tables.window_stats(messages.sparkSession, output_table),
        lambda deliveries: windows.window_stats(
            deliveries, window_seconds, slide_seconds
        ),
    )


def start_sessions(
    messages: DataFrame, run: Run, output_table: str, gap_seconds: int = 300
) -> StreamingQuery:
    """Sessionize reviews per URL, starting a new session after a gap longer than ``gap_seconds``.

    A late review may extend or merge sessions of any age. A batch reads only the sessions that ended recently
    enough for its earliest review to affect them, and writes only those that change.
    """
    table = tables.review_sessions(messages.sparkSession, output_table)

    def process_batch(deliveries: DataFrame, change: Change) -> None:
        version = table.current()
        if version.includes(change):
            return
        with cached(
            windows.session_pieces(deliveries, gap_seconds)
        ) as partial_sessions:
            (min_hour,) = partial_sessions.agg(
                hour_label(add_seconds(F.min("first_published"), -gap_seconds))
            ).first()
            if min_hour is None:
                return
            candidates = table.read(
                [hour for hour in version.folders if hour >= min_hour], version
            )
            existing = candidates.join(partial_sessions.select("url"), "url", "semi")
            sessions = windows.join_sessions(
                partial_sessions.unionByName(existing), gap_seconds
            )
            table.merge(
                windows.changed_rows(
                    existing, sessions, ["url", "first_published", "last_published"]
                ),
                change,
            )

    return for_each_batch(parse_reviews(messages), run, process_batch)


def start_score_alerts(
    messages: DataFrame,
    run: Run,
    reviews: DataFrame,
    stats_table: str,
    output_table: str,
    window_seconds: int = STATS_WINDOW_SECONDS,
    min_reviews: int = 3,
    drop: float = 1.5,
) -> StreamingQuery:
    """Maintain one alert for each window in which a URL scores far below its mean in the archived ``reviews``.

    An alert is written as soon as a window qualifies, and rewritten only to update or retract it when more reviews
    arrive for that window. ``stats_table`` holds the window statistics and must be exclusive to this job. Baselines
    are computed once at startup.
    """
    spark = messages.sparkSession
    baselines = materialize(windows.baseline_scores(reviews))
    stats = tables.window_stats(spark, stats_table)
    alerts = tables.score_alerts(spark, output_table)

    def process_batch(deliveries: DataFrame, change: Change) -> None:
        if alerts.current().includes(change):
            return
        with cached(windows.window_stats(deliveries, window_seconds)) as batch_stats:
            hours = stats.partitions_of(batch_stats)
            stats.merge(batch_stats, change)
            join_keys = ["window_start", "url"]
            old_alerts, totals = (
                table.read(hours).join(batch_stats, join_keys, "semi")
                for table in (alerts, stats)
            )
            new_alerts = windows.score_alerts(totals, baselines, min_reviews, drop)
            alerts.merge(
                windows.changed_rows(old_alerts, new_alerts, join_keys), change
            )

    return for_each_batch(parse_reviews(messages), run, process_batch)
