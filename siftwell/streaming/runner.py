"""Start streaming queries whose micro-batches are idempotent when replayed after a failure."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from siftwell.sources.table import Change, Table

log = logging.getLogger(__name__)

_LOG_INTERVAL_SECONDS = 30


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger interval for a streaming query.

    ``checkpoint`` must be on shared storage and exclusive to this job. Without an ``interval``, such as
    ``"1 minute"``, the query processes all available data and stops.
    """

    checkpoint: str
    interval: str | None = None

    def configure(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Set the checkpoint location and trigger on a writer."""
        writer = writer.option("checkpointLocation", self.checkpoint)
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )


def for_each_batch(
    stream_df: DataFrame,
    run: Run,
    handler: Callable[[DataFrame, Change], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``handler`` with an idempotency key that is stable across replays.

    The key includes the query ID, which is stored in the checkpoint. Batch IDs restart with a new
    checkpoint, so without the query ID new batches would be mistaken for ones already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, Change(query_id, batch_id))

    return run.configure(
        stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    ).start()


def start_incremental_aggregation(
    stream_df: DataFrame,
    run: Run,
    table: Table,
    aggregate: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Aggregate each micro-batch and merge the result into a table.

    The table is the only state. Unlike a state store it needs no watermark to stay small, since a batch writes
    only its own aggregates, so late data is never dropped.
    """
    return for_each_batch(
        stream_df,
        run,
        lambda batch_df, change: table.merge(aggregate(batch_df), change),
    )


def monitor_query(query: StreamingQuery) -> None:
    """Block until a query terminates, logging each batch's duration and observed metrics. Raises if it failed."""
    last_logged_id, terminated = -1, False
    while not terminated:
        terminated = query.awaitTermination(_LOG_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            if progress.batchId > last_logged_id and progress.numInputRows:
                last_logged_id = progress.batchId
                metrics = {
                    name: row.asDict() for name, row in progress.observedMetrics.items()
                }
                log.info(
                    "Batch %d took %d ms %s",
                    progress.batchId,
                    progress.batchDuration,
                    metrics or "",
                )
