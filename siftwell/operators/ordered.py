"""Order-dependent calculations that stay parallel when group sizes are skewed."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.session import materialize, shuffle_partitions

_RANGE_PARTITION_ID = "_slice"
_GLOBAL_GROUP_KEY = "_only_group"


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1.

    Spark applies the limit in every task before the shuffle as well, so a large group shuffles only ``n``
    rows per task. This applies up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= n)


@dataclass(frozen=True)
class _Measure:
    value: Column
    aggregate: Callable[[Column], Column]
    # Merges a partition's local result with the offset from the other partitions to give the final result.
    finish: Callable[[Column, Column], Column]
    running: bool = True


def _partition_offsets(
    partitioned: DataFrame, group_cols: list[str], measures: Mapping[str, _Measure]
) -> DataFrame:
    """For each partition of a multi-partition group, aggregate its preceding partitions, or all of them for totals."""
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(_RANGE_PARTITION_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local_aggs = (
        measure.aggregate(measure.value).alias(name)
        for name, measure in measures.items()
    )
    offsets = (
        measure.aggregate(F.col("_own")[name])
        .over(preceding_window if measure.running else group_window)
        .alias(name)
        for name, measure in measures.items()
    )
    return (
        partitioned.groupBy(*group_cols, _RANGE_PARTITION_ID)
        .agg(F.struct(*local_aggs).alias("_own"))
        .select(
            F.struct(*group_cols, _RANGE_PARTITION_ID).alias("_piece"),
            F.struct(*offsets).alias("_carry"),
            F.count("*").over(group_window).alias("_pieces"),
        )
        .filter(F.col("_pieces") > 1)
    )


def with_running_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Mapping[str, Column] | None = None,
    minima: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running ``sums``, ``minima`` and ``maxima``, up to and including each row, and whole-group ``totals``.

    A plain window would sort each group in one task. Here the rows are range-partitioned evenly by the sort
    order, so a large group spans many partitions. Each partition aggregates locally and then merges in an offset
    from the group's preceding partitions. Only the first and last group of a partition can extend into another, so
    the offsets are at most two rows per shuffle partition, regardless of the data, and are broadcast.

    ``order_by`` should be unique within a group: tied rows cannot be split across partitions. The input is read twice,
    once to sample the range boundaries, so materialize it first if it is expensive and has not just been shuffled.
    """
    measure_specs = [
        (
            sums,
            partial(
                _Measure,
                aggregate=F.sum,
                finish=lambda local, offset: F.coalesce(local + offset, local, offset),
            ),
        ),
        (minima, partial(_Measure, aggregate=F.min, finish=F.least)),
        (maxima, partial(_Measure, aggregate=F.max, finish=F.greatest)),
        (
            totals,
            partial(
                _Measure,
                aggregate=F.sum,
                finish=lambda local, offset: F.coalesce(offset, local),
                running=False,
            ),
        ),
    ]
    measures = {
        name: factory(value)
        for values, factory in measure_specs
        for name, value in (values or {}).items()
    }

    group_cols = list(group_by) or [_GLOBAL_GROUP_KEY]
    shuffled = df.repartitionByRange(*group_by, *order_by)
    partitioned = materialize(
        shuffled.withColumns(
            {
                _RANGE_PARTITION_ID: F.spark_partition_id(),
                _GLOBAL_GROUP_KEY: F.lit(True),
            }
        )
    )

    partition_window = Window.partitionBy(*group_cols, _RANGE_PARTITION_ID)
    running_window = partition_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_aggs = {
        name: measure.aggregate(measure.value).over(
            running_window if measure.running else partition_window
        )
        for name, measure in measures.items()
    }
    results = (
        measure.finish(F.col(name), F.col("_carry")[name]).alias(name)
        for name, measure in measures.items()
    )
    return (
        partitioned.repartitionById(
            shuffle_partitions(df.sparkSession), F.col(_RANGE_PARTITION_ID)
        )
        .withColumns(local_aggs)
        .join(
            F.broadcast(_partition_offsets(partitioned, group_cols, measures)),
            F.struct(*group_cols, _RANGE_PARTITION_ID) == F.col("_piece"),
            "left",
        )
        .select(*df.columns, *results)
    )
