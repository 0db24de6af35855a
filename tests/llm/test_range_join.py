import math

import numpy as np
import pyarrow as pa
import pytest

from siftwell.llm.range_join import (
    _assign_cells,
    _prune_pivots,
    _build_tiles,
    _normalize_rows,
    cluster_similar_vectors,
)
from tests.llm.support import reference_connected_components
from tests.support import assert_rows, simulate_executor_loss

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("width, threshold", [(3, 0.995), (12, 0.8), (4, 0.1)])
def test_neighbor_counts_and_clusters_match_brute_force(
    spark, frame, as_if_large, width, threshold
):
    rng = np.random.default_rng(width)
    random_points = rng.normal(size=(500, width))
    dense_cluster = random_points[0] + rng.normal(scale=0.05, size=(200, width))
    points = rng.permutation(
        np.concatenate(
            [
                random_points,
                dense_cluster,
                random_points[[1] * 50],
                3 * random_points[:20],
            ]
        )
    )
    adjacency = _normalize_rows(points) @ _normalize_rows(points).T >= threshold
    roots = reference_connected_components(
        range(len(points)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, root, root == n) for n, root in roots.items()
    ]
    result = cluster_similar_vectors(
        frame(list(enumerate(points.tolist())), VECTOR_SCHEMA), threshold, 60, 20
    )
    simulate_executor_loss(spark)
    assert_rows(result, expected)


def test_assigns_vectors_only_to_nearby_cells():
    points = _normalize_rows(np.random.default_rng(0).normal(size=(2000, 3)))
    *_, cells = _assign_cells(points[:50], 0.999, pa.array(points.tolist()))
    assert len(cells.values) < 1.5 * len(points)


def test_counts_dense_cluster_neighbors_without_pairwise_comparisons(frame):
    rng = np.random.default_rng(0)
    dense_cluster = _normalize_rows(
        rng.normal(size=64) + rng.normal(scale=0.05, size=(300, 64))
    )
    pivots = _prune_pivots(dense_cluster[:20], 0.9)
    home_cells, in_core, cells = _assign_cells(
        pivots, 0.9, pa.array(dense_cluster.tolist())
    )
    assignments = zip(
        range(300),
        [1] * 300,
        dense_cluster.tolist(),
        home_cells.tolist(),
        in_core.tolist(),
        cells.to_pylist(),
    )
    schema = "id long, copies long, vector array<double>, home int, in_core boolean, cells array<int>"
    assert (
        len(pivots) == 1
        and _build_tiles(frame(list(assignments), schema), 10).isEmpty()
    )
    result = cluster_similar_vectors(
        frame(list(enumerate(dense_cluster.tolist())), VECTOR_SCHEMA), block_rows=10
    )
    assert_rows(result, [(n, 299, 0, n == 0) for n in range(300)])


def test_handles_edge_case_vectors_threshold_ties_and_column_name_collisions(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    # The first two vectors have a cosine similarity of exactly 0.6. The last has a different dimension.
    valid_vectors = [
        [3.0, 4.0],
        [1.0, 0.0],
        [-1e300, 0.0],
        [-1e-300, 0.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (n, vector, "old") for n, vector in enumerate(valid_vectors + invalid_vectors)
    ] + [(None, [1.0, 0.0], None)]
    expected = [(0, 1, 0, True), (1, 1, 0, False), (2, 1, 2, True), (3, 1, 2, False)]
    expected += [(n, 0, n, True) for n in range(4, 17)]
    rows = rows + [(20, [0.0, -1.0], None)] * 2
    expected = expected + [(20, 1, 20, True)] * 2
    assert_rows(
        cluster_similar_vectors(frame(rows, f"{VECTOR_SCHEMA}, n_links string"), 0.6),
        expected,
    )
    assert cluster_similar_vectors(frame([], VECTOR_SCHEMA)).collect() == []
