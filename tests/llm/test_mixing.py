from collections import Counter

import numpy as np
import pytest

from siftwell.llm.mixing import sample_mix, fit_rates, plan_mix
from tests.llm.support import DIALECTS, collect_by_key, make_text
from tests.llm.test_classifier import SMALL_SETTINGS

MEMBERSHIP_SCHEMA = "n_tokens long, posterior array<double>"


def test_hard_membership_rates_equal_target_over_available_tokens(frame):
    memberships_df = frame(
        [(300, [1.0, 0.0, 0.0]), (100, [0.0, 1.0, 0.0])], MEMBERSHIP_SCHEMA
    )
    assert [
        row.rate for row in fit_rates(memberships_df, [1, 1, 5], max_rate=4.0).collect()
    ] == pytest.approx([2 / 3, 2])
    assert [
        row.rate for row in fit_rates(memberships_df, [1, 1, 0]).collect()
    ] == pytest.approx([1 / 3, 1])
    assert [
        row.rate
        for row in fit_rates(memberships_df, [0, 1, 0], total_tokens=1000).collect()
    ] == pytest.approx([0, 1])


def test_soft_membership_rates_meet_targets_within_bounds(frame):
    rng = np.random.default_rng(1)
    token_counts = rng.integers(0, 500, 300)
    posteriors = rng.dirichlet([0.5, 0.15, 0.1], 300)
    memberships_df = frame(
        list(zip(token_counts.tolist(), posteriors.tolist())), MEMBERSHIP_SCHEMA
    ).coalesce(1)
    rates = np.array(
        [
            row.rate
            for row in fit_rates(
                memberships_df, [0.15, 0.45, 0.4], 50_000, max_rate=3.0
            ).collect()
        ]
    )
    assert (rates * token_counts) @ posteriors == pytest.approx(
        [7_500, 22_500, 20_000], rel=0.02
    )
    assert 0 <= rates.min() < 0.01 and 2.9 < rates.max() <= 3


def test_sampled_mix_matches_target_proportions(frame):
    dialects = ["north"] * 600 + ["middle"] * 200 + ["south"] * 100
    rows = [
        (n, make_text(n, 30, DIALECTS[dialect]), dialect, "old")
        for n, dialect in enumerate(dialects)
    ]
    documents_df = frame(
        rows, "doc_id long, text string, dialect string, copies string"
    ).coalesce(2)
    labels_df = documents_df.filter("doc_id % 10 = 0")
    plan_df = plan_mix(
        documents_df,
        labels_df,
        "dialect",
        {"north": 1, "middle": 1, "absent": 9},
        max_rate=3,
        settings=SMALL_SETTINGS,
    )
    sampled_rows = sample_mix(documents_df, plan_df).collect()
    counts = Counter(row.dialect for row in sampled_rows)
    assert [
        counts[dialect] for dialect in ("north", "middle", "south")
    ] == pytest.approx([450, 450, 0], abs=30)
    assert Counter(row.doc_id for row in sampled_rows) == +Counter(
        {doc_id: row.copies for doc_id, row in collect_by_key(plan_df).items()}
    )
    assert {row.copies for row in sampled_rows} == {"old"}


def test_samples_each_edge_case_row_once_without_labels(frame):
    schema = "doc_id long, text string, lang string, rate string"
    rows = [
        (None, "a b", None, "old"),
        (1, None, None, None),
        (1, None, None, None),
        (2, make_text(1, 100_000), None, ""),
    ]
    for input_rows in (rows, []):
        documents_df = frame(input_rows, schema)
        sampled_df = sample_mix(
            documents_df,
            plan_mix(
                documents_df, documents_df, "lang", {"en": 1}, settings=SMALL_SETTINGS
            ),
        )
        assert Counter(map(tuple, sampled_df.collect())) == Counter(input_rows)
