import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from siftwell.llm.arrays import mix64, sizes_to_offsets
from siftwell.llm.dart_minhash import WeightedSets, compute_signatures
from siftwell.llm.near_dedup import cluster_near_duplicates
from siftwell.llm.queries import near_duplicates, read_table
from tests.llm.support import (
    collect_by_key,
    reference_connected_components,
    make_text,
    words,
)
from tests.support import assert_rows, data_folder, simulate_executor_loss


def reference_clusters(texts: dict[int, str | None]) -> dict[int, int]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = (text or "").encode().split()
        shingles[doc_id] = Counter(
            tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))
        )
    edges = [
        (left, right)
        for (left, a), (right, b) in combinations(shingles.items(), 2)
        if not a.keys().isdisjoint(b) and 5 * (a & b).total() >= 4 * (a | b).total()
    ]
    return reference_connected_components(texts, edges)


@pytest.mark.parametrize(
    "size, scale", [(1, 1), (3, 1000), (40, 0.2), (40, 7), (5000, 1)]
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(size, scale):
    weights_a, weights_b = (
        np.random.default_rng(size).uniform(0.1, 2, (2, size)) * scale
    )
    elements = mix64(np.arange(size, dtype=np.uint64))
    sets = WeightedSets(
        np.tile(elements, 2),
        np.concatenate([weights_a, weights_b]),
        sizes_to_offsets(np.array([size, 0, size])),
    )
    signatures = compute_signatures(sets, 2000)
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signatures[0] == signatures[2]).mean() == pytest.approx(
        similarity, abs=0.04
    )
    assert not signatures[1].any()
    assert (
        compute_signatures(WeightedSets(elements, weights_a, np.array([0, size])), 2000)
        == signatures[0]
    ).all()


def test_clusters_match_brute_force_near_threshold(spark, documents, as_if_large):
    rng = random.Random(3)
    texts = [None, "", " \n", "two words", "two  words\n", "two other words"]
    for seed in range(6):
        variant = words(seed, 100)
        for step in range(15):
            variant = list(variant if seed % 2 else words(seed, 100))
            for position in rng.sample(range(100), rng.randint(1, 3)):
                variant[position] = f"changed{step}"
            texts.append(" ".join(variant))
    texts += [f"{make_text(50, 80)} {make_text(60 + n, 15 + n)}" for n in range(30)]
    texts += [
        "la " * 100,
        "la " * 90,
        "la " * 30,
        make_text(7, 60_000),
        make_text(7, 59_000),
    ]
    rng.shuffle(texts)
    result = cluster_near_duplicates(documents(texts))
    simulate_executor_loss(spark)
    expected = reference_clusters(dict(enumerate(texts)))
    assert_rows(
        result, [(doc_id, root, doc_id == root) for doc_id, root in expected.items()]
    )


def test_handles_edge_case_keys_and_column_name_collisions(frame):
    schema = "doc_id long, text string, class_id string, id string"
    rows = [
        (None, make_text(1), "x", "y"),
        (5, make_text(1), None, None),
        (5, make_text(1), None, None),
        (5, make_text(2), "x", "y"),
    ]
    rows += [
        (-3, make_text(2), "x", "y"),
        (8, make_text(1), "x", "y"),
        (9, make_text(3), "x", "y"),
    ]
    expected = [(-3, -3, True), (5, -3, False), (8, -3, False), (9, 9, True)]
    assert_rows(cluster_near_duplicates(frame(rows, schema)), expected)
    assert cluster_near_duplicates(frame([], schema)).collect() == []


def test_near_duplicates_query_matches_brute_force(spark):
    folder = data_folder("sf0.001")
    expected = reference_clusters(
        dict(read_table(spark, folder, "documents").select("doc_id", "text").collect())
    )
    assert {
        doc_id: row.class_id
        for doc_id, row in collect_by_key(near_duplicates(spark, folder)).items()
    } == expected
    assert len(set(expected.values())) < len(expected)
