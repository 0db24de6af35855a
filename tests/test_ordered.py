"""Tests for running aggregates and joins, whose results must not depend on partitioning."""

import random

import pytest
from pyspark.sql import functions as F

from siftwell.operators.joins import broadcast_if_small
from siftwell.operators.ordered import with_running_aggregates
from tests.support import assert_rows, get_physical_plan


@pytest.mark.parametrize("by", [["key"], []])
def test_running_aggregates_match_reference_when_groups_span_partitions(
    frame, as_if_large, by
):
    rng = random.Random(2)
    keys = ["hot"] * 6 + ["a", "z", None]
    rows = [
        (rng.choice(keys), step, rng.choice([None, *range(-5, 9)]))
        for step in range(400)
    ]
    rows += [("lone", 400, 3), ("void", 401, None)]
    value_col = F.col("value")
    result_df = with_running_aggregates(
        frame(rows, "key string, step long, value long"),
        by,
        [F.desc("step")],
        sums={"sum": value_col},
        minima={"min": value_col},
        maxima={"max": value_col},
        totals={"total": value_col},
    )

    expected = []
    for row in rows:
        group = [
            other
            for other in rows
            if other[2] is not None and (not by or other[0] == row[0])
        ]
        window_values = [other[2] for other in group if other[1] >= row[1]]
        total = sum(other[2] for other in group) if group else None
        running_aggs = [
            agg_func(window_values) if window_values else None
            for agg_func in (sum, min, max)
        ]
        expected.append((*row, *running_aggs, total))
    assert_rows(result_df, expected)


def test_running_aggregates_distribute_skewed_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(8000).withColumn("key", F.lit("hot"))
    numbered_df = with_running_aggregates(
        skewed_df, ["key"], ["id"], sums={"position": F.lit(1)}
    )
    partition_counts = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("position").alias("rows"))
        .collect()
    )
    assert max(partition.rows for partition in partition_counts) < 2000


def test_running_aggregates_handle_empty_input(frame):
    assert (
        with_running_aggregates(
            frame([], "step long"), [], ["step"], sums={"n": F.lit(1)}
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "max_bytes, join", [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_broadcast_if_small_respects_size_threshold(spark, max_bytes, join):
    joined_df = spark.range(1000).join(
        broadcast_if_small(spark.range(50), max_bytes), "id"
    )
    assert join in get_physical_plan(joined_df)
    assert joined_df.count() == 50
