"""Compute the connected components of a graph from an edge list."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.llm.frames import checkpoint_and_cleanup
from siftwell.operators.joins import join_lookup

EDGES_PER_TASK = 500_000

_EDGE_SCHEMA = "node long, root long"


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node ID in each node's component, for nodes 0 to ``n_nodes - 1``."""
    parents = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return parents


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each non-root node to the smallest node in its local component."""
    edge_arrays = [
        np.column_stack([values.to_numpy() for values in batch.columns])
        for batch in batches
    ]
    if edge_arrays:
        nodes, local_ids = np.unique(
            np.concatenate(edge_arrays).ravel(), return_inverse=True
        )
        roots = nodes[
            find_component_roots(len(nodes), local_ids[0::2], local_ids[1::2])
        ]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one root and is not itself a root."""
    endpoints_df = edges_df.select("node", F.lit(True).alias("is_leaf")).union(
        edges_df.select("root", F.lit(False))
    )
    return (
        endpoints_df.groupBy("node")
        .agg((F.bool_or("is_leaf") & (F.count("*") > 1)).alias("open"))
        .filter("open")
        .isEmpty()
    )


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node ID in its component.

    ``edges_df`` must have two integer columns. Duplicate edges, self-loops and edges with a null endpoint are ignored.

    Each iteration contracts every partition with union-find, then redirects each edge to its root's root. These are
    the small-star and large-star steps of Kiveris et al. (2014), so long chains converge in few iterations. Each task
    holds about ``edges_per_task`` edges, regardless of skew in node degree.
    """
    node, root = F.col("node"), F.col("root")
    edges_df = checkpoint_and_cleanup(
        edges_df.toDF("node", "root")
        .select(node.cast("long"), root.cast("long"))
        .filter(node != root)
    )
    # After the first contraction each node has at most one edge per task, so partitioning by node alone becomes safe.
    partition_keys = [node, root]
    while (n_tasks := math.ceil(edges_df.count() / edges_per_task)) > 1:
        contracted_df = checkpoint_and_cleanup(
            edges_df.distinct()
            .repartition(n_tasks, *partition_keys)
            .mapInArrow(_contract_local_components, _EDGE_SCHEMA)
        )
        if _is_star_forest(contracted_df):
            return contracted_df
        parents_df = (
            contracted_df.groupBy("node").agg(F.min("root")).toDF("root", "above")
        )
        edges_df = checkpoint_and_cleanup(
            join_lookup(contracted_df, parents_df, "root", "left").select(
                node, F.coalesce("above", "root").alias("root")
            )
        )
        partition_keys = [node]
    return checkpoint_and_cleanup(
        edges_df.coalesce(1).mapInArrow(_contract_local_components, _EDGE_SCHEMA)
    )
