"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

The corpus is too large to index in one task, so it is partitioned such that identical byte windows are co-located:

1. A window's *anchor* is its minimizer, the minimum hash of its shorter substrings. Identical windows have the same
   anchor. Consecutive windows sharing an anchor form a *segment* (the ``piece`` column). Segments whose anchor occurs
   nowhere else are pruned.
2. The remaining segments are deduplicated, keeping their occurrence counts, and partitioned by anchor. Each task
   builds run-length indexes over them and flags positions whose matching statistic is at least the window length.
3. Segments of a skewed anchor, one too frequent for a single index, are processed recursively with longer anchors.
   The last level uses whole windows as anchors, so its groups stay small regardless of frequency.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siftwell.llm import arrays
from siftwell.llm.frames import column, with_arrow_columns, checkpoint_and_cleanup
from siftwell.llm.run_length_index import RunLengthIndex
from siftwell.operators.joins import join_lookup

MIN_BYTES = 200
MAX_GROUP = 4096

# Anchor lengths as fractions of the window. Shorter anchors give fewer segments; longer ones give smaller groups.
_ANCHOR_SHARES = (0.24, 0.92, 1)
_HASH_BATCH_BYTES = 2**17
_INDEX_BATCH_BYTES = 2**18
_SPANS_TYPE = "array<struct<begin: long, end: long>>"


def _window_anchors(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of each sliding window, and the substring hashes the anchors were selected from."""
    covered = min(8, anchor_bytes)
    hashes = arrays.uint64_windows(data)[: len(data) - covered + 1] << np.uint64(
        64 - 8 * covered
    )
    while True:
        mixed_hashes = hashes * arrays.GOLDEN_RATIO_64
        mixed_hashes ^= mixed_hashes >> 32
        if not (step := min(covered, anchor_bytes - covered)):
            break
        hashes = mixed_hashes[:-step] + hashes[step:]
        covered = covered + step
    min_hashes = mixed_hashes
    covered = 1
    hashes_per_window = window - anchor_bytes + 1
    while step := min(covered, hashes_per_window - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes, mixed_hashes


def _split_chunk_by_anchor(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> list[np.ndarray]:
    """Split a chunk of texts starting at ``offsets`` into segments.

    Return each segment's text index, start, size, anchor, and whether the anchor recurs within the segment.
    """
    anchors, hashes = _window_anchors(data, window, anchor_bytes)
    is_boundary = np.append(arrays.run_start_mask(anchors), True)
    is_boundary[
        np.clip(np.concatenate([offsets, offsets - window + 1]), 0, len(anchors))
    ] = True
    bounds = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    within_text = bounds[:-1] + window <= offsets[text_indices + 1]

    # Periodic text can keep the same anchor indefinitely, so cap its segments at the normal maximum size.
    hashes_per_window = window - anchor_bytes + 1
    segment_counts = -(-np.diff(bounds) // hashes_per_window) * within_text
    run_ids = arrays.segment_ids(segment_counts)
    starts = bounds[run_ids] + hashes_per_window * arrays.concat_ranges(
        0, segment_counts
    )
    sizes = np.minimum(hashes_per_window, bounds[run_ids + 1] - starts) + window - 1

    # Two windows in a segment can match only if the anchor slides out of the window and the minimum is unchanged.
    anchor_exits = np.flatnonzero(hashes[: len(anchors)] == anchors)
    recurs = np.searchsorted(anchor_exits, starts + sizes - window) > np.searchsorted(
        anchor_exits, starts
    )
    return [
        text_indices[run_ids],
        starts,
        sizes,
        anchors[starts].view(np.int64),
        recurs,
    ]


def _split_batches_by_anchor(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.split_batches(batches, 1, _HASH_BATCH_BYTES):
        data, offsets = arrays.byte_view(batch["data"])
        for chunk_start in range(0, len(data) - window + 1, _HASH_BATCH_BYTES):
            chunk = data[chunk_start : chunk_start + _HASH_BATCH_BYTES + window - 1]
            text_indices, starts, sizes, anchors, recurs = _split_chunk_by_anchor(
                chunk, offsets - chunk_start, window, anchor_bytes
            )
            content = chunk.tobytes()
            digests = [
                xxhash.xxh3_64_intdigest(content[pos : pos + n])
                for pos, n in zip(starts.tolist(), sizes.tolist())
            ]
            yield pa.record_batch(
                {
                    "id": batch["id"].take(text_indices),
                    "copies": batch["copies"].take(text_indices),
                    "start": (chunk_start + starts - offsets[text_indices]).astype(
                        np.int32
                    ),
                    "size": sizes.astype(np.int32),
                    "anchor": anchors,
                    "digest": np.array(digests, np.uint64).view(np.int64),
                    "anchor_recurs": recurs,
                }
            )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by anchor into small blocks without splitting an anchor across blocks."""
    pending: list[pa.RecordBatch] = []
    for batch in arrays.split_batches(batches, 1, _INDEX_BATCH_BYTES):
        block = pa.concat_batches([*pending, batch])
        anchors = block["id"].field("anchor").to_numpy()
        last_group_start = int(np.searchsorted(anchors, anchors[-1]))
        if last_group_start:
            yield block[:last_group_start]
        pending = [block[last_group_start:]]
    yield from pending


def _find_matching_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in _rebatch_by_anchor(batches):
        data, offsets = arrays.byte_view(block["data"])
        index = RunLengthIndex.build(data, offsets, block["copies"].to_numpy())
        positions = np.flatnonzero(index.matching_statistics() >= window)
        if not len(positions):
            continue
        segment_ids = arrays.segment_ids(np.diff(offsets))[positions]
        run_starts = np.flatnonzero(
            arrays.run_start_mask(positions - np.arange(len(positions)))
            | arrays.run_start_mask(segment_ids)
        )
        segment_ids = segment_ids[run_starts]
        run_ends = np.append(run_starts[1:], len(positions)) - 1
        spans = [
            positions[run_starts] - offsets[segment_ids],
            positions[run_ends] + window - offsets[segment_ids],
        ]
        matched_segments, span_counts = np.unique(segment_ids, return_counts=True)
        spans = arrays.lists(
            arrays.sizes_to_offsets(span_counts),
            pa.StructArray.from_arrays(spans, ["begin", "end"]),
        )
        yield pa.record_batch(
            {"id": block["id"].take(matched_segments), "spans": spans}
        )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted array for each ``id``."""
    window_spec = Window.partitionBy("id").orderBy("begin", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        spans.withColumn("after_gap", F.col("begin") > prev_max_end)
        .withColumn("run", F.count_if("after_gap").over(window_spec))
        .groupBy("id", "run")
        .agg(
            F.struct(F.min("begin").alias("begin"), F.max("end").alias("end")).alias(
                "span"
            )
        )
    )
    return merged.groupBy("id").agg(F.sort_array(F.collect_list("span")).alias("spans"))


def _extract_requested_segments(data: Column) -> Column:
    """Extract the segments listed in the ``wanted`` column from a text.

    Pass ``data`` as a lambda variable to avoid copying the text out of its row for every segment.
    """
    return F.transform(
        "wanted",
        lambda request: F.struct(
            request.piece.alias("id"),
            F.substring(data, request.start + 1, request.size).alias("data"),
            request.total.alias("copies"),
            request.crowded.alias("crowded"),
        ),
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_sizes: Sequence[int], max_group: int
) -> DataFrame:
    """Return ``id`` and ``spans`` for the texts (``id``, ``data``, ``copies``) that contain a duplicate window."""
    anchor_bytes, *remaining_anchor_sizes = anchor_sizes
    id_type = texts.schema["id"].dataType.simpleString()
    segments = texts.mapInArrow(
        partial(_split_batches_by_anchor, window, anchor_bytes),
        f"id {id_type}, copies long, start int, size int, anchor long, digest long, anchor_recurs boolean",
    )
    recurs = F.col("anchor_recurs") | (F.col("copies") > 1)
    repeated_anchors = (
        segments.groupBy("anchor")
        .agg(F.sum(1 + recurs.cast("int")).alias("weight"))
        .filter("weight > 1")
    )
    candidates = checkpoint_and_cleanup(
        join_lookup(segments, repeated_anchors, "anchor").select(
            F.struct("anchor", "digest").alias("piece"),
            (
                F.col("weight") > max_group if remaining_anchor_sizes else F.lit(False)
            ).alias("crowded"),
            *("id", "start", "size", "copies"),
        )
    )

    segment_requests = (
        candidates.groupBy("piece", "crowded")
        .agg(
            F.min(F.struct("id", "start", "size")).alias("first"),
            F.sum("copies").alias("total"),
        )
        .select("piece", "crowded", "total", "first.*")
        .groupBy("id")
        .agg(
            F.collect_list(
                F.struct("piece", "crowded", "total", "start", "size")
            ).alias("wanted")
        )
    )
    distinct_segments = checkpoint_and_cleanup(
        texts.join(segment_requests, "id").select(
            F.inline(
                F.flatten(F.transform(F.array("data"), _extract_requested_segments))
            )
        )
    )

    matches = (
        distinct_segments.filter(~F.col("crowded"))
        .repartition("id.anchor")
        .sortWithinPartitions("id.anchor")
        .mapInArrow(
            partial(_find_matching_spans, window),
            f"id struct<anchor: long, digest: long>, spans {_SPANS_TYPE}",
        )
    )
    skewed_segments = distinct_segments.filter("crowded").drop("crowded")
    if remaining_anchor_sizes and skewed_segments.count():
        matches = matches.union(
            _find_repeated_spans(
                skewed_segments, window, remaining_anchor_sizes, max_group
            )
        )

    relative_spans = candidates.join(matches.toDF("piece", "spans"), "piece").select(
        "id", "start", F.inline("spans")
    )
    start = F.col("start")
    return _merge_spans(
        relative_spans.select(
            "id", *((start + F.col(bound)).alias(bound) for bound in ("begin", "end"))
        )
    )


def _remove_spans(rows: pa.Array) -> list[list]:
    kept_bytes, clean_texts = [], []
    for content, spans in zip(
        rows.field("data").to_pylist(), rows.field("spans").to_pylist()
    ):
        bounds = [
            0,
            *(bound for span in spans for bound in (span["begin"], span["end"])),
            len(content),
        ]
        parts = [content[begin:end] for begin, end in zip(bounds[0::2], bounds[1::2])]
        kept_bytes.append(b"".join(parts))
        clean_texts.append("".join(part.decode(errors="ignore") for part in parts))
    return [kept_bytes, clean_texts]


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_group: int = MAX_GROUP,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    Occurrences may be in the same text and may overlap, but never cross text boundaries. All occurrences are removed,
    including the first. Adds ``removed_spans``, the merged removed ranges as end-exclusive byte offsets;
    ``kept_bytes``, the exact remaining bytes; and ``clean_text``, those bytes decoded with partial characters dropped.
    ``max_group`` limits the number of segments per anchor in an index and does not affect the result.

    Null text is treated as empty, and there is no limit on text length. Rows with duplicate or null keys are processed
    normally, so identical texts among them count as duplicates. Empty input gives empty output. The added columns
    overwrite existing columns of the same name; other columns pass through unchanged, including nulls.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    data = F.coalesce(column(text).cast("string"), F.lit("")).cast("binary")
    # Identical texts have the same spans removed, so the text hash is enough to disambiguate duplicate keys.
    composite_key = F.struct(
        F.coalesce(column(key).cast("long"), F.lit(0)).alias("key"),
        F.xxhash64(data).alias("hash"),
    )
    texts = documents.select(
        composite_key.alias("id"),
        data.alias("data"),
        F.lit(1).cast("long").alias("copies"),
    )
    anchor_sizes = sorted(
        {max(1, round(fraction * min_bytes)) for fraction in _ANCHOR_SHARES}
    )
    repeated_spans = checkpoint_and_cleanup(
        _find_repeated_spans(texts, min_bytes, anchor_sizes, max_group)
    )

    rows = documents.drop("removed_spans").select(
        F.struct("*").alias("row"), composite_key.alias("id")
    )
    spans = F.coalesce("spans", F.array().cast(_SPANS_TYPE)).alias("removed_spans")
    with_spans = rows.join(repeated_spans, "id", "left").select("row.*", spans)
    source = F.struct(data.alias("data"), F.col("removed_spans").alias("spans"))
    return with_arrow_columns(
        with_spans, source, _remove_spans, "kept_bytes binary, clean_text string"
    )
