"""Cluster exact and near-duplicate documents.

1. Compute a DartMinHash signature per text and split it into LSH bands. Deduplicate texts with identical shingles.
2. Bucket texts by band hash. Compute exact similarity only against each bucket's leader (its most central member),
   so the number of comparisons is linear in the size of a near-duplicate cluster.
3. A bucket is resolved once all its members are in one cluster. For texts in the other buckets, use prefix filtering
   to find all cross-cluster edges. The filter prunes texts that only share a passage, however many there are.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.llm import arrays
from siftwell.llm.components import connected_components
from siftwell.llm.dart_minhash import count_shingles, compute_signatures
from siftwell.llm.frames import column, with_arrow_columns, checkpoint_and_cleanup
from siftwell.operators.joins import join_lookup

# DartMinHash generates as many darts for a short text as for a long one, so limit each batch by text count.
_TEXT_BATCH_SIZE = 64
# Floating-point tolerance, so that rounding does not exclude pairs exactly at the similarity threshold.
_EPSILON = 1e-6


def _compute_sketches(width: int, bands: int, rows: int, texts: pa.Array) -> list:
    """Return a digest of each text's weighted shingles and its LSH bucket for each band."""
    digests, buckets = [], []
    for batch_start in range(0, len(texts), _TEXT_BATCH_SIZE):
        shingles = count_shingles(
            texts[batch_start : batch_start + _TEXT_BATCH_SIZE], width
        )
        entries = np.column_stack([shingles.elements.view(np.int64), shingles.weights])
        digests += [
            xxhash.xxh3_128_digest(entries[begin:end].tobytes())
            for begin, end in pairwise(shingles.offsets)
        ]
        band_hashes = np.arange(bands, dtype=np.uint64)
        for minhashes in np.split(
            compute_signatures(shingles, bands * rows), rows, axis=1
        ):
            band_hashes = arrays.mix64(band_hashes + minhashes)
        buckets.append(band_hashes.view(np.int64))
    return [digests, arrays.matrix_to_list_array(np.concatenate(buckets))]


def _tokens(width: int, texts: pa.Array) -> list:
    """Return one hash per shingle occurrence, so Jaccard on the hashes equals weighted Jaccard on the shingles."""
    shingles = count_shingles(texts, width)
    tokens = (
        np.repeat(shingles.elements, shingles.weights)
        + arrays.concat_ranges(0, shingles.weights).view(np.uint64)
        * arrays.GOLDEN_RATIO_64
    )
    return [
        arrays.lists(
            arrays.sizes_to_offsets(shingles.weights)[shingles.offsets],
            tokens.view(np.int64),
        )
    ]


def _explode_buckets(texts: DataFrame, *columns: str) -> DataFrame:
    return texts.select("id", *columns, F.explode("buckets").alias("bucket"))


def _pair_with_bucket_leaders(candidates: DataFrame) -> DataFrame:
    """Pair each bucket member with its leader: the member with the largest sum of bucket sizes (``company``)."""
    members = _explode_buckets(candidates, "company")
    leaders = members.groupBy("bucket").agg(
        F.max(F.struct("company", "id"))["id"].alias("other")
    )
    return (
        join_lookup(members, leaders, "bucket")
        .filter("id != other")
        .select("id", "other")
        .distinct()
    )


def _find_unresolved_texts(candidates: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return ``id``, ``root`` and ``tokens`` for texts that share a bucket with a text from another cluster."""
    assignments = candidates.select("id", "buckets").join(
        clusters.toDF("id", "root"), "id", "left"
    )
    members = _explode_buckets(
        assignments.withColumn("root", F.coalesce("root", "id")), "root"
    )
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("root") < F.max("root")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = (
        join_lookup(members, mixed_buckets, "bucket").select("id", "root").distinct()
    )
    return unresolved.join(candidates.select("id", "tokens"), "id")


def _select_prefix_tokens(texts: DataFrame, threshold: float) -> DataFrame:
    """Return each text's prefix tokens: those that could be the rarest token it shares with a similar text.

    ``rest`` counts the tokens from that position onward, ordered by frequency, and is an upper bound on the overlap.
    """
    tokens = texts.select("id", "root", F.size("tokens").alias("size"), "tokens")
    tokens = tokens.select("id", "root", "size", F.explode("tokens").alias("token"))
    shared_tokens = join_lookup(
        tokens, tokens.groupBy("token").count().filter("count > 1"), "token"
    )
    by_frequency = F.sort_array(F.collect_list(F.struct("count", "token")))["token"]
    sorted_tokens = shared_tokens.groupBy("id", "root", "size").agg(
        by_frequency.alias("tokens"), F.count("*").alias("n_shared")
    )
    prefix_length = (
        F.floor(F.col("n_shared") - threshold * F.col("size") + _EPSILON) + 1
    )
    prefix = F.posexplode(
        F.slice("tokens", 1, F.greatest(prefix_length, F.lit(0)).cast("int"))
    ).alias("place", "token")
    prefixes = sorted_tokens.select("id", "root", "size", "n_shared", prefix)
    return prefixes.select(
        "token",
        "root",
        "id",
        "size",
        (F.col("n_shared") - F.col("place")).alias("rest"),
    )


def _find_cross_cluster_pairs(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return the cross-cluster candidate pairs that pass the prefix filter.

    For a given token the filter depends only on ``size`` and ``rest``, so it runs on their distinct values per cluster.
    IDs are joined back afterwards, to avoid pairing a large cluster's members with each other or with every near miss.
    """
    overlap_ratio = threshold / (1 + threshold)
    # In a similar pair, the overlap is at least 2 * overlap_ratio times the size of the shorter text.
    shorter = prefixes.filter(
        F.col("rest") + _EPSILON >= 2 * overlap_ratio * F.col("size")
    )
    longer = prefixes.toDF("token", "other_root", "other", "other_size", "other_rest")
    shorter_keys = shorter.drop("id").distinct()
    longer_keys = longer.drop("other").distinct()
    can_match = F.least("rest", "other_rest") + _EPSILON >= overlap_ratio * (
        F.col("size") + F.col("other_size")
    )
    key_pairs = join_lookup(longer_keys, shorter_keys, "token").filter(
        "root != other_root AND size <= other_size"
    )
    pairs = (
        key_pairs.filter(can_match)
        .join(shorter, shorter_keys.columns)
        .join(longer, longer_keys.columns)
    )
    return (
        pairs.filter("size < other_size OR id < other").select("id", "other").distinct()
    )


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity is at least ``threshold``."""
    tokens = texts.select("id", "tokens")
    # A leader appears in many pairs, so join its tokens last to avoid shuffling a copy with each pair.
    pair_tokens = pairs.join(tokens, "id").join(
        tokens.toDF("other", "other_tokens"), "other"
    )
    sizes = pair_tokens.select(
        "id",
        "other",
        F.size(F.array_intersect("tokens", "other_tokens")).alias("common"),
        (F.size("tokens") + F.size("other_tokens")).alias("total"),
    )
    return sizes.filter(
        F.col("common") * (1 + threshold) + _EPSILON >= threshold * F.col("total")
    ).select("id", "other")


def cluster_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    rows_per_band: int = 5,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster near-duplicates and return each document's integer key, ``class_id`` and ``kept`` flag.

    Two texts match if the count-weighted Jaccard similarity of their word shingles is at least ``threshold``. Words
    are split on ASCII whitespace and compared exactly. ``class_id`` is the minimum key in the connected component, and
    only that document is marked ``kept``. Pairs below the threshold never match. A pair at the threshold is missed
    only if no band collides, which with the defaults has probability 1 in 20,000; at similarity 0.9, one in billions.

    Texts shorter than a shingle match if they have the same words; null and blank texts form one cluster. There is no
    length limit. Rows with null keys are dropped, and rows with the same key are treated as one document with the
    matches of all its texts. Empty input gives empty output. Other columns are ignored, regardless of their names.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = documents.select(
        column(key).cast("long").alias("id"), column(text).cast("string").alias("text")
    )
    texts = texts.filter(F.col("id").isNotNull())
    sketch_fn = partial(_compute_sketches, shingle_words, bands, rows_per_band)
    sketches = with_arrow_columns(
        texts,
        F.col("text"),
        sketch_fn,
        "digest binary, buckets array<long>",
        without=["text"],
    )
    sketches = checkpoint_and_cleanup(sketches)
    unique_sketches = checkpoint_and_cleanup(
        sketches.groupBy("digest").agg(
            F.min("id").alias("id"), F.first("buckets").alias("buckets")
        )
    )

    members = _explode_buckets(unique_sketches)
    candidate_texts = (
        join_lookup(
            members, members.groupBy("bucket").count().filter("count > 1"), "bucket"
        )
        .groupBy("id")
        .agg(F.collect_list("bucket").alias("buckets"), F.sum("count").alias("company"))
        .join(texts, "id")
    )
    tokenize_fn = partial(_tokens, shingle_words)
    candidates = checkpoint_and_cleanup(
        with_arrow_columns(
            candidate_texts,
            F.col("text"),
            tokenize_fn,
            "tokens array<long>",
            without=["text"],
        )
    )

    clusters = connected_components(
        _filter_similar_pairs(
            _pair_with_bucket_leaders(candidates), candidates, threshold
        )
    )
    unresolved = checkpoint_and_cleanup(_find_unresolved_texts(candidates, clusters))
    prefixes = checkpoint_and_cleanup(_select_prefix_tokens(unresolved, threshold))
    cross_cluster_edges = _filter_similar_pairs(
        _find_cross_cluster_pairs(prefixes, threshold), unresolved, threshold
    )
    exact_duplicates = sketches.select("id", "digest").join(
        unique_sketches.select("digest", F.col("id").alias("other")), "digest"
    )
    clusters = connected_components(
        clusters.union(cross_cluster_edges).union(
            exact_duplicates.select("id", "other")
        )
    )

    cluster_id = F.coalesce("root", "id")
    assignments = (
        sketches.select("id").distinct().join(clusters.toDF("id", "root"), "id", "left")
    )
    return assignments.select(
        F.col("id").alias(key),
        cluster_id.alias("class_id"),
        (cluster_id == F.col("id")).alias("kept"),
    )
