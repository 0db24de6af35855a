"""Run-length Burrows-Wheeler transform (BWT) index for computing matching statistics within a block of strings.

Based on the r-index (Gagie, Navarro and Prezza, 2020): the suffix array is sampled only at the first and last entry
of each BWT run. Duplicate strings lengthen existing runs without adding new ones, so they add no cost.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from siftwell.llm import arrays

# A symbol is a byte value plus one, or 0 for the string terminator. Seven symbols fit in one sort key.
_SYMBOL_BITS, _KEY_SYMBOLS = 9, 7


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(symbols)
    padded = np.concatenate([symbols + 1, np.zeros(_KEY_SYMBOLS, symbols.dtype)])
    keys = np.zeros(size, np.int64)
    for shift in range(_KEY_SYMBOLS):
        keys <<= _SYMBOL_BITS
        keys |= padded[shift : shift + size]

    result = np.empty(size, np.int64)
    rank = np.zeros(size + 1, np.int64)
    rows = np.arange(size)
    suffixes = np.arange(size)
    prefix_length = _KEY_SYMBOLS
    while len(rows):
        order = np.argsort(keys)
        suffixes = suffixes[order]
        is_group_start = arrays.run_start_mask(keys[order])
        result[rows] = suffixes
        rank[suffixes] = np.maximum.accumulate(rows * is_group_start) + 1
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        rows, suffixes = rows[tied], suffixes[tied]
        keys = rank[suffixes] << 32 | rank[np.minimum(suffixes + prefix_length, size)]
        prefix_length *= 2
    return result


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix pair, capped at ``limits``.

    The limits must stop before any string terminator.
    """
    words = np.ascontiguousarray(arrays.uint64_windows(symbols.astype(np.uint8)))
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    offset = 0
    while len(active_pairs):
        diff_bits = (
            words[left[active_pairs] + offset] ^ words[right[active_pairs] + offset]
        )
        lengths[active_pairs] += np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        offset += 8
        active_pairs = active_pairs[(diff_bits == 0) & (limits[active_pairs] > offset)]
    return np.minimum(lengths, limits)


@dataclass(frozen=True)
class RunLengthIndex:
    """BWT index with constant space per run and string. Rows are the sorted suffixes of every copy of each string."""

    # First row of each run, followed by the total row count.
    run_starts: np.ndarray
    # LF mapping of each run's first row (the row after prepending the preceding symbol), and the run containing it.
    targets: np.ndarray
    target_runs: np.ndarray
    # After LF mapping: the LCP of a run's first row with the row above, and of its last row with the row below.
    shared_above: np.ndarray
    shared_below: np.ndarray
    # For each string: its length, and the row of the empty suffix of its first copy.
    sizes: np.ndarray
    end_rows: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, offsets: np.ndarray, copies: np.ndarray) -> Self:
        """Build an index with ``copies[n]`` copies of the n-th string. Requires at least one string."""
        sizes = np.diff(offsets)
        symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
        string_ids = arrays.segment_ids(sizes + 1)
        string_ends = offsets[1:] + np.arange(len(sizes))
        suffixes = suffix_array(symbols)
        rows = arrays.sizes_to_offsets(copies[string_ids[suffixes]])
        end_rows = np.empty(len(sizes), np.int64)
        end_rows[string_ids[suffixes[: len(sizes)]]] = rows[: len(sizes)]

        bwt = symbols[suffixes - 1]
        bounds = np.append(np.flatnonzero(arrays.run_start_mask(bwt)), len(bwt))
        run_starts = rows[bounds]
        run_order = np.argsort(bwt[bounds[:-1]], kind="stable")
        targets, target_runs, lcp_above, lcp_below = np.zeros(
            (4, len(run_order)), np.int64
        )
        targets[run_order] = lf_starts = arrays.sizes_to_offsets(
            np.diff(run_starts)[run_order]
        )[:-1]
        target_runs[run_order] = np.searchsorted(run_starts, lf_starts, "right") - 1

        # Consecutive runs in this order are adjacent after LF mapping, so only their boundary samples need comparing.
        last_samples = (suffixes[bounds[1:][run_order[:-1]] - 1] - 1) % len(symbols)
        first_samples = (suffixes[bounds[:-1][run_order[1:]]] - 1) % len(symbols)
        suffix_lengths = string_ends[string_ids] - np.arange(len(symbols))
        limits = np.minimum(suffix_lengths[last_samples], suffix_lengths[first_samples])
        lcp_above[run_order[1:]] = lcp_below[run_order[:-1]] = _common_prefix_lengths(
            symbols, last_samples, first_samples, limits
        )
        return cls(
            run_starts, targets, target_runs, lcp_above, lcp_below, sizes, end_rows
        )

    def matching_statistics(self) -> np.ndarray:
        """Return, for each byte, the length of the longest substring that starts there and also occurs elsewhere.

        All strings are traversed backwards through the index in lockstep. A suffix's longest match is with an
        adjacent row. Within a run, LF mapping keeps rows adjacent and both LCPs grow by one; at run boundaries the
        new LCPs come from the samples.
        """
        longest_first = np.argsort(-self.sizes, kind="stable")
        row = self.end_rows[longest_first]
        position = np.cumsum(self.sizes)[longest_first]
        run = np.zeros(len(row), np.int64)
        lcp_above = lcp_below = np.zeros(len(row), np.int64)
        lengths = np.zeros(self.sizes.sum(), np.int64)
        for n_active in np.searchsorted(
            -self.sizes[longest_first], -np.arange(self.sizes.max())
        ):
            row = row[:n_active]
            run = run[:n_active]
            position = position[:n_active] - 1
            past_run_end = np.flatnonzero(row >= self.run_starts[run + 1])
            run[past_run_end] = (
                np.searchsorted(self.run_starts, row[past_run_end], "right") - 1
            )
            run_offset = row - self.run_starts[run]
            lcp_above = np.where(
                run_offset == 0, self.shared_above[run], lcp_above[:n_active] + 1
            )
            lcp_below = np.where(
                row + 1 == self.run_starts[run + 1],
                self.shared_below[run],
                lcp_below[:n_active] + 1,
            )
            row = self.targets[run] + run_offset
            run = self.target_runs[run]
            lengths[position] = np.maximum(lcp_above, lcp_below)
        return lengths
