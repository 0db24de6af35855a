"""Batch jobs for the review topic."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftwell import schemas
from siftwell.jobs.bookkeeping import ObservedMetrics
from siftwell.operators.messages import encode_reviews, parse_reviews, rejected_messages
from siftwell.operators.scores import filter_valid_reviews
from siftwell.operators.windows import STATS_WINDOW_SECONDS, window_stats
from siftwell.session import cached
from siftwell.sources import tables
from siftwell.sources.files import read_partitioned, write_partitions
from siftwell.sources.topic import publish

log = logging.getLogger(__name__)


def write_rejects(rejected_df: DataFrame, quarantine: str, load: str) -> None:
    """Write rejected messages to ``quarantine/load=<load>/``, overwriting that partition."""
    output_df = rejected_df.select(
        *schemas.REJECTED_MESSAGE.names, F.lit(load).alias("load")
    )
    write_partitions(output_df, quarantine, ["load"])


def read_rejects(spark: SparkSession, quarantine: str) -> DataFrame:
    """Read the quarantined messages, including their ``reason`` and ``load`` columns."""
    return read_partitioned(
        spark, quarantine, StructType([*schemas.REJECTED_MESSAGE]).add("load", "string")
    )


def quarantine_rejects(
    messages: DataFrame, quarantine: str, load: str = "batch"
) -> dict[str, int]:
    """Quarantine invalid messages with their original bytes and return counts by reason.

    Rerunning with the same ``load`` name overwrites that partition, so use a unique name for each range of the topic.
    """
    write_rejects(rejected_messages(messages), quarantine, load)
    quarantined_df = read_rejects(messages.sparkSession, quarantine).filter(
        F.col("load") == load
    )
    counts = dict(quarantined_df.groupBy("reason").count().collect())
    log.info("Rejected deliveries by reason: %s", counts)
    return counts


def republish(reviews: DataFrame, topic: str) -> int:
    """Republish valid archived reviews and return the message count. Every run publishes all of them again."""
    metrics = ObservedMetrics(
        encode_reviews(filter_valid_reviews(reviews)), F.count("*").alias("published")
    )
    publish(metrics.frame, topic)
    published_count = metrics.counts()["published"]
    log.info("Published %d messages", published_count)
    return published_count


def backfill_window_stats(
    messages: DataFrame, output_table: str, window_seconds: int = STATS_WINDOW_SECONDS
) -> None:
    """Recompute every window that the messages fall into, leaving the table's other windows unchanged."""
    table = tables.window_stats(messages.sparkSession, output_table)
    base_version = table.current()
    with cached(window_stats(parse_reviews(messages), window_seconds)) as stats:
        affected_partitions = table.partitions_of(stats) if base_version.folders else []
        windows = stats.select("window_start", "window_end").distinct()
        unchanged_df = table.read(affected_partitions, base_version).join(
            windows, windows.columns, "left_anti"
        )
        table.rewrite(
            base_version, affected_partitions, stats.unionByName(unchanged_df)
        )
