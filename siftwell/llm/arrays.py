"""NumPy and Arrow helpers shared by the operators' tasks: flat string buffers, ragged ranges and 64-bit hashes."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment defined by ``offsets``. Empty segments sum to 0."""
    totals = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    is_nonempty = offsets[1:] > offsets[:-1]
    totals[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment defined by ``offsets``. Fast for sparse masks."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and every value that differs from its predecessor."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def iter_chunk_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive segments totaling at most ``limit`` elements. A larger segment gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def byte_view(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as a flat byte array and their offsets into it. Nulls are treated as empty strings."""
    binary = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_view(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``byte_view``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_python_strings(strings: pa.Array) -> list[str]:
    """Convert an Arrow array to Python strings. Nulls become empty strings and invalid UTF-8 becomes U+FFFD."""
    values = (
        strings.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return [value.decode("utf-8", "replace") for value in values]


def lists(offsets: np.ndarray, values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return lists(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def split_batches(
    batches: Iterable[pa.RecordBatch], column_index: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``limit`` bytes or list elements of a column each. Structs are sized by their first field."""
    for batch in batches:
        values = batch.column(column_index)
        if pa.types.is_struct(values.type):
            values = values.field(0)
        if pa.types.is_list(values.type):
            offsets = sizes_to_offsets(values.value_lengths().fill_null(0).to_numpy())
        else:
            offsets = byte_view(values)[1]
        for chunk in iter_chunk_slices(offsets, limit):
            yield batch[chunk]


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def find_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts and sizes of whitespace-delimited words, and each string's offset into those arrays."""
    is_word_byte = ~is_space(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    sizes = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    return starts, sizes, np.searchsorted(starts, offsets)


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each position as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte slice."""
    block_counts = (sizes + 7) >> 3
    slice_ids = segment_ids(block_counts)
    byte_offsets = concat_ranges(0, block_counts) << 3
    remaining = (sizes[slice_ids] - byte_offsets).astype(np.uint64)
    blocks = uint64_windows(data)[starts[slice_ids] + byte_offsets] << (
        64 - 8 * np.minimum(remaining, 8)
    )
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(mix64(blocks + remaining * GOLDEN_RATIO_64))]
    )
    return np.diff(prefix_sums[sizes_to_offsets(block_counts)])
