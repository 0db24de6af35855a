"""Exact cosine similarity self-join that links similar vectors and clusters them into connected components.

On the unit sphere, the cosine threshold is equivalent to a Euclidean radius. Each vector is a *member* of its nearest
pivot's Voronoi cell (its ``home``) and also *probes* the cells that the triangle inequality cannot prune. Cells are
then joined independently. Large cells are split into tiles of bounded size, and each tile emits link counts and a
spanning forest instead of the matching pairs.

A cell's *core* is the set of vectors within half the radius of its pivot. By the triangle inequality they are all
linked to each other, so dense clusters of near-duplicates are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.llm import arrays
from siftwell.llm.components import connected_components, find_component_roots
from siftwell.llm.frames import column, with_arrow_columns, checkpoint_and_cleanup
from siftwell.operators.joins import join_lookup

# Tolerances well above the floating-point error in a distance or a cosine.
_DISTANCE_SLACK, _COSINE_SLACK = 1e-6, 1e-9
_PROBE_BATCH_SIZE = 256
_PROBES_PER_MEMBER = 4
# Approximate cap on elements per block, so blocks of high-dimensional vectors have fewer rows.
_BLOCK_COMPONENTS = 2**20


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to a zero-padded float64 matrix, scaling rows by powers of two so squaring cannot overflow."""
    sizes = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max()))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1))[1][:, None])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cosine_to_euclidean(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _prune_pivots(candidates: np.ndarray, threshold: float) -> np.ndarray:
    """Drop candidates inside an already selected pivot's core to avoid splitting a dense cluster across many cells."""
    is_selected = np.ones(len(candidates), bool)
    for i, cosines in enumerate(candidates @ candidates.T):
        if is_selected[i]:
            is_selected[i + 1 :] &= (
                _cosine_to_euclidean(cosines[i + 1 :])
                > _cosine_to_euclidean(threshold) / 2
            )
    return candidates[is_selected]


def _assign_cells(pivots: np.ndarray, threshold: float, vectors: pa.ListArray) -> list:
    """Return each vector's home cell, whether it is in that cell's core, and the cells to probe for matches."""
    radius = _cosine_to_euclidean(threshold) + _DISTANCE_SLACK
    cells = np.arange(len(pivots))
    home_cells, in_core, probe_masks = [], [], []
    for start in range(0, len(vectors), _PROBE_BATCH_SIZE):
        points = _normalize_rows(
            _to_scaled_matrix(vectors[start : start + _PROBE_BATCH_SIZE])
        )
        dim = min(points.shape[1], pivots.shape[1])
        distances = _cosine_to_euclidean(points[:, :dim] @ pivots[:, :dim].T)
        home_cell = distances.argmin(axis=1)[:, None]
        min_distance = distances.min(axis=1)[:, None]
        # If y is within the radius r of x and nearer to q than to p, then d(x, q) <= d(y, q) + r <= d(x, p) + 2 r.
        reachable = distances <= min_distance + 2 * radius
        # The segment from x to y must also cross the bisecting hyperplane of p and q.
        pivot_distances = (
            _cosine_to_euclidean(pivots[home_cell[:, 0]] @ pivots.T) + _DISTANCE_SLACK
        )
        reachable &= distances**2 - min_distance**2 <= 2 * radius * pivot_distances
        # Probe each pair of cells in one direction only. Alternating the direction by parity balances the load.
        probe_masks.append(
            (reachable & (((home_cell + cells) % 2 == 1) == (home_cell < cells)))
            | (home_cell == cells)
        )
        home_cells.append(home_cell[:, 0])
        in_core.append(
            min_distance[:, 0] <= _cosine_to_euclidean(threshold) / 2 - _DISTANCE_SLACK
        )
    probe_masks = np.concatenate(probe_masks)
    probed_cells = arrays.lists(
        arrays.sizes_to_offsets(probe_masks.sum(axis=1)), np.nonzero(probe_masks)[1]
    )
    return [np.concatenate(home_cells), np.concatenate(in_core), probed_cells]


def _compute_core_links(assignments: DataFrame) -> DataFrame:
    """Compute link counts and component roots within each core, using the same schema as the tile results."""
    members = assignments.filter("in_core").select(
        "id", "copies", "home", F.size("vector").alias("width")
    )
    cores = members.groupBy("home", "width").agg(
        F.min("id").alias("root"), F.sum("copies").alias("total")
    )
    link_count = (F.col("total") - F.col("copies")).alias("links")
    return join_lookup(members, cores, ["home", "width"]).select(
        "id", "root", link_count
    )


def _build_tiles(assignments: DataFrame, block_rows: int) -> DataFrame:
    """Hash-partition each cell's members and probes into blocks, with one tile per (member, probe) block pair."""
    passthrough_columns = ["id", "copies", "vector", "home", "in_core"]
    probes = assignments.select(*passthrough_columns, F.explode("cells").alias("cell"))
    is_member = F.col("home") == F.col("cell")
    # Core vectors do not probe their own cell. Their links to non-core members are found when those members probe.
    is_probe = ~(is_member & F.col("in_core"))
    block_counts = probes.groupBy("cell").agg(
        F.ceil(F.count_if(is_member) / block_rows).alias("resident_blocks"),
        F.ceil(F.count_if(is_probe) / (_PROBES_PER_MEMBER * block_rows)).alias(
            "probe_blocks"
        ),
    )
    probe_tiles = F.transform(
        F.sequence(F.lit(0), F.col("resident_blocks") - 1),
        lambda block: block * F.col("probe_blocks")
        + F.pmod(F.xxhash64("id"), "probe_blocks"),
    )
    first_tile = F.pmod(F.xxhash64("id"), "resident_blocks") * F.col("probe_blocks")
    member_tiles = F.when(
        is_member, F.sequence(first_tile, first_tile + F.col("probe_blocks") - 1)
    )
    # Safe to broadcast: the block counts have at most one row per pivot.
    return (
        probes.join(
            F.broadcast(
                block_counts.filter("resident_blocks > 0 AND probe_blocks > 0")
            ),
            "cell",
        )
        .select(
            "*",
            F.posexplode(F.array(F.when(is_probe, probe_tiles), member_tiles)).alias(
                "is_resident", "tiles"
            ),
        )
        .select(
            "cell",
            F.explode("tiles").alias("tile"),
            "is_resident",
            *passthrough_columns
        )
        .withColumn("width", F.size("vector"))
    )


def _find_similar_pairs(
    probes: np.ndarray, members: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the probe and member indices of pairs with cosine similarity >= ``threshold``, per batch of probes."""
    normalized_members = _normalize_rows(members).T
    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        batch = probes[start : start + _PROBE_BATCH_SIZE]
        cosines = (_normalize_rows(batch) @ normalized_members).ravel()
        candidates = np.flatnonzero(cosines >= threshold - _COSINE_SLACK)
        (left, right), is_match = (
            np.divmod(candidates, len(members)),
            cosines[candidates] >= threshold + _COSINE_SLACK,
        )
        # Recheck borderline pairs with the direct cosine formula, which rounds identically in every tile.
        a = batch[left[~is_match]]
        b = members[right[~is_match]]
        is_match[~is_match] = (a * b).sum(axis=1) / np.sqrt(
            (a * a).sum(axis=1) * (b * b).sum(axis=1)
        ) >= threshold
        yield start + left[is_match], right[is_match]


def _join_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Return the tile-local count of linked rows and component root (minimum id) for each vector with a link."""
    ids, nodes = np.unique(tile["id"].to_numpy(), return_inverse=True)
    matrix = _to_scaled_matrix(tile["vector"].combine_chunks())
    copies = tile["copies"].to_numpy()
    is_cross_cell = tile["home"].to_numpy() != tile["cell"].to_numpy()
    in_core = tile["in_core"].to_numpy()
    probes, members = (
        np.flatnonzero(tile["is_resident"].to_numpy() == side) for side in (0, 1)
    )
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for probe_indices, member_indices in _find_similar_pairs(
        matrix[probes], matrix[members], threshold
    ):
        left = probes[probe_indices]
        right = members[member_indices]
        dedup_mask = is_cross_cell[left] | in_core[right] | (nodes[left] < nodes[right])
        left, right = left[dedup_mask], right[dedup_mask]
        np.add.at(link_counts, nodes[left], copies[right])
        np.add.at(link_counts, nodes[right], copies[left])
        roots = find_component_roots(len(ids), roots[nodes[left]], roots[nodes[right]])[
            roots
        ]
    return pa.table({"id": ids, "root": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )


def _compute_vector_links(
    distinct_vectors: DataFrame, threshold: float, block_rows: int, max_pivots: int
) -> DataFrame:
    """Compute partial link counts and roots for all cores and tiles. The vectors must be valid and deduplicated."""
    n_vectors, max_dim = distinct_vectors.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    if not n_vectors:
        return distinct_vectors.select(
            "id", F.col("id").alias("root"), F.col("copies").alias("links")
        )
    block_rows = min(block_rows, math.ceil(_BLOCK_COMPONENTS / max_dim))
    n_pivots = min(math.ceil(2 * n_vectors / block_rows), max_pivots)
    sample = (
        distinct_vectors.orderBy(F.xxhash64("id", "vector"))
        .limit(n_pivots)
        .toArrow()["vector"]
        .combine_chunks()
    )
    assign_cells = partial(
        _assign_cells,
        _prune_pivots(_normalize_rows(_to_scaled_matrix(sample)), threshold),
        threshold,
    )
    assignments = checkpoint_and_cleanup(
        with_arrow_columns(
            distinct_vectors,
            F.col("vector"),
            assign_cells,
            "home int, in_core boolean, cells array<int>",
        )
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(threshold, tile)

    tiles = _build_tiles(assignments, block_rows).groupBy("cell", "tile", "width")
    return checkpoint_and_cleanup(
        tiles.applyInArrow(join_tile, "id long, root long, links long").union(
            _compute_core_links(assignments)
        )
    )


def cluster_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    block_rows: int = 4096,
    max_pivots: int = 4096,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster similar vectors and return each row's integer key, ``n_links``, ``component_id`` and ``kept`` flag.

    Two rows are linked if their cosine similarity, in double precision, is at least ``threshold``. ``n_links``
    counts a row's direct links, ``component_id`` is the minimum key in its connected component, and ``kept`` marks
    the row with that key. A block holds ``block_rows`` vectors, or fewer if they are high-dimensional, and there are
    about two pivots per block, up to ``max_pivots``. Both settings affect performance only, never the result.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links, and vectors of
    different dimensions are never linked. Rows with a null key are dropped; different vectors must have different
    keys. Duplicate rows count like any other duplicate vector. Empty input gives empty output. Other columns are
    not read.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    is_valid = F.forall(column(vector), lambda x: F.abs(x) < math.inf) & F.exists(
        column(vector), lambda x: x != 0
    )
    rows = vectors.select(
        column(key).cast("long").alias("key"),
        F.when(is_valid, column(vector)).alias("vector"),
    )
    rows = rows.filter(F.col("key").isNotNull())
    distinct_vectors = checkpoint_and_cleanup(
        rows.dropna()
        .groupBy("vector")
        .agg(F.min("key").alias("id"), F.count("*").alias("copies"))
    )

    partial_links = _compute_vector_links(
        distinct_vectors, threshold, block_rows, max_pivots
    )
    link_counts = partial_links.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(partial_links.select("id", "root")).toDF("id", "root")
    joined = rows.join(
        distinct_vectors.join(link_counts, "id", "left").join(roots, "id", "left"),
        "vector",
        "left",
    )
    component_id = F.coalesce("root", "id", "key")
    return joined.select(
        F.col("key").alias(key),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        (component_id == F.col("key")).alias("kept"),
    )
