"""Row count metrics for jobs and progress tracking for backfills."""

import logging
from collections.abc import Iterable, Iterator
from datetime import date
from itertools import groupby

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from siftwell.hours import HourRange
from siftwell.sources.files import FileStore, RetireCallback

log = logging.getLogger(__name__)


class ObservedMetrics:
    """Metrics collected during the first action on ``self.frame``, avoiding an extra pass over the data.

    Use them for monitoring only: rows recomputed after an executor failure may be counted twice.
    """

    def __init__(self, df: DataFrame, *metrics: Column) -> None:
        self._recount = df.agg(*metrics)
        self._observation = Observation()
        self.frame = df.observe(self._observation, *metrics)

    def counts(self) -> dict[str, int]:
        """Return the metric values by name. Call this only after the action has run."""
        try:
            return self._observation.get
        except Py4JJavaError:
            # When a shuffle receives no rows, adaptive query execution prunes that part of the plan and its metrics.
            return self._recount.first().asDict()


def split_backfill_range(
    hours: HourRange, days: Iterable[date], days_per_step: int
) -> list[HourRange]:
    """Split a range into backfill steps covering the given ``days`` that overlap it.

    Step boundaries fall on fixed dates regardless of the range, so overlapping backfills share their steps.
    """
    days_in_range = sorted(day for day in set(days) if hours.touches(day))
    batches = (
        list(batch)
        for _, batch in groupby(
            days_in_range, lambda day: day.toordinal() // days_per_step
        )
    )
    return [hours.within(batch[0], batch[-1]) for batch in batches]


def iter_pending_steps(
    spark: SparkSession, steps: Iterable[HourRange], marker_dir: str | None
) -> Iterator[HourRange]:
    """Yield the steps with no completion marker in ``marker_dir``, writing a marker after each is processed.

    If ``marker_dir`` is None, every step is yielded. Steps are idempotent, so the markers are only an optimization.
    """
    if marker_dir is None:
        yield from steps
        return
    store = FileStore(spark, marker_dir)
    completed_steps = set(store.files(marker_dir))
    for step in steps:
        if str(step) in completed_steps:
            log.info("Skipping %s, which an earlier run finished", step)
            continue
        yield step
        store.write_text(f"{marker_dir}/{step}", "")


def retire_files(obsolete_paths: list[str], retire: RetireCallback | None) -> None:
    """Pass obsolete files to the ``retire`` callback if given, otherwise log that they can be deleted."""
    if obsolete_paths and retire:
        retire(obsolete_paths)
    elif obsolete_paths:
        log.info(
            "%d files are no longer needed and can be removed, such as %s",
            len(obsolete_paths),
            obsolete_paths[0],
        )
