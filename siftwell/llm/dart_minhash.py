"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020).

Each element's hash seeds a Poisson process that generates points ("darts") in a (weight, rank) plane. A dart hits a
set if it falls below that element's weight in the set. Each dart is assigned to one signature position, which keeps
the hit with the lowest rank. The probability that two sets match at a position equals their weighted Jaccard
similarity. A signature of length k needs only about k log k darts, whereas standard MinHash hashes each element k times.
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from siftwell.llm import arrays

# Poisson(1) CDF for the number of darts in a unit-area cell, scaled to 32 bits.
_POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]) * 2**32
).astype(np.uint64)


class WeightedSets(NamedTuple):
    """Weighted sets in CSR layout: set n is the slice ``offsets[n]:offsets[n + 1]`` of ``elements`` and ``weights``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def count_shingles(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Return each text's distinct word shingle hashes in ascending order, weighted by occurrence count.

    A text with fewer than ``shingle_size`` words, including an empty one, produces a single shingle of all its words.
    """
    data, text_offsets = arrays.byte_view(texts)
    word_starts, word_sizes, word_offsets = arrays.find_words(data, text_offsets)
    word_counts = np.diff(word_offsets)
    padded_offsets = arrays.sizes_to_offsets(np.maximum(word_counts, shingle_size))
    padded_word_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    padded_word_hashes[arrays.concat_ranges(padded_offsets[:-1], word_counts)] = (
        arrays.hash_slices(data, word_starts, word_sizes)
    )
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_size):
        hashes = arrays.mix64(
            hashes + padded_word_hashes[shift : shift + padded_offsets[-1]]
        )

    shingle_counts = np.diff(padded_offsets) - shingle_size + 1
    hashes = hashes[arrays.concat_ranges(padded_offsets[:-1], shingle_counts)]
    offsets = arrays.sizes_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_run_start = arrays.run_start_mask(hashes)
    is_run_start[offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    return WeightedSets(
        hashes[run_starts],
        np.diff(run_starts, append=len(hashes)),
        np.searchsorted(run_starts, offsets),
    )


def _generate_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the element index, rank and fingerprint of every dart below its element's weight and maximum rank.

    The weight axis is split into strips of width 1, 2, 4 and so on, and each strip is split along the rank axis into
    unit-area cells. All sets share the same grid, and an element's cost grows only logarithmically with its weight.
    """
    strip_counts = np.ceil(np.log2(weights + 1)).astype(np.int64)
    element_idx = arrays.segment_ids(strip_counts)
    strip_idx = arrays.concat_ranges(0, strip_counts)
    strip_widths = np.exp2(strip_idx)
    weight_limits = (weights[element_idx] - (strip_widths - 1)) / strip_widths
    rank_limits = max_ranks[element_idx] * strip_widths
    strip_seeds = arrays.mix64(elements[element_idx] + strip_idx.view(np.uint64))

    cell_counts = np.ceil(rank_limits).astype(np.int64)
    cell_strip = arrays.segment_ids(cell_counts)
    cell_row = arrays.concat_ranges(0, cell_counts)
    cell_seeds = arrays.mix64(strip_seeds[cell_strip] + cell_row.view(np.uint64))

    dart_counts = np.searchsorted(_POISSON_CDF_THRESHOLDS, cell_seeds >> 32, "right")
    cell_idx = arrays.segment_ids(dart_counts)
    dart_hashes = arrays.mix64(
        cell_seeds[cell_idx] + arrays.concat_ranges(0, dart_counts).view(np.uint64)
    )
    weight_coords, rank_coords = dart_hashes.view(np.uint32).reshape(-1, 2).T / 2**32
    rank_coords += cell_row[cell_idx]
    strip_idx = cell_strip[cell_idx]
    hit_idx = np.flatnonzero(
        (weight_coords < weight_limits[strip_idx])
        & (rank_coords < rank_limits[strip_idx])
    )
    strip_idx = strip_idx[hit_idx]
    return (
        element_idx[strip_idx],
        rank_coords[hit_idx] / strip_widths[strip_idx],
        arrays.mix64(dart_hashes[hit_idx]),
    )


def compute_signatures(sets: WeightedSets, n_hashes: int) -> np.ndarray:
    """Return one row of ``n_hashes`` fingerprints per set, all zeros for a zero-weight set. Weights may be fractional."""
    total_weights = arrays.sums(sets.weights, sets.offsets)
    set_ids = arrays.segment_ids(np.diff(sets.offsets))
    min_ranks = np.full(len(total_weights) * n_hashes, np.inf)
    signatures = np.zeros(len(total_weights) * n_hashes, np.uint64)
    # This many darts fill every position about 7/8 of the time. Incomplete signatures retry with a higher rank limit.
    expected_darts = n_hashes * (math.log(n_hashes) + 2)
    is_incomplete = total_weights > 0
    while is_incomplete.any():
        active_idx = np.flatnonzero(is_incomplete[set_ids])
        element_idx, ranks, fingerprints = _generate_darts(
            sets.elements[active_idx],
            sets.weights[active_idx],
            expected_darts / total_weights[set_ids[active_idx]],
        )
        positions = set_ids[active_idx][element_idx] * n_hashes + (
            (fingerprints >> 32) * n_hashes >> 32
        ).view(np.int64)
        np.minimum.at(min_ranks, positions, ranks)
        min_rank_idx = np.flatnonzero(ranks == min_ranks[positions])
        signatures[positions[min_rank_idx]] = fingerprints[min_rank_idx]
        is_incomplete &= np.isinf(min_ranks).reshape(-1, n_hashes).any(axis=1)
        expected_darts *= 2
    return signatures.reshape(-1, n_hashes)
