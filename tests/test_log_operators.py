"""Tests for log classification and profiling operators. Malformed lines are synthetic."""

import json
import random
from collections import Counter
from statistics import fmean

from siftwell.operators import logs
from tests.support import assert_rows, at, log_line, collect_rows

KEY = logs.CATEGORY_LABEL

CLASSIFICATION_CASES = {
    '{"labels":{"KEY":"a"}}': ("categorized", "ok", "a"),
    ' {"labels" : {"n":{"x":1}, "KEY":"caf\\u00e9 "}} ': ("categorized", "ok", "café "),
    '{"labels":{"KEY":""}}': ("categorized", "ok", ""),
    '{"labels":{"KEY":"a","KEY":"b"}}': ("categorized", "ok", "b"),
    '{"labels":"s","labels":{"KEY":"a"}}': ("categorized", "ok", "a"),
    '{"labels":{"k8s-pod\\/app_kubernetes_io\\/instance":"a"}}': (
        "categorized",
        "ok",
        "a",
    ),
    '{"labels":{"KEY":null}}': ("uncategorized", "no_value", None),
    '{"labels":{"KEY":7}}': ("uncategorized", "no_value", None),
    '{"labels":{"x":{"KEY":"a"}}}': ("uncategorized", "no_key", None),
    '{"labels":{}}': ("uncategorized", "no_key", None),
    '{"labels":null}': ("uncategorized", "no_labels", None),
    '{"Labels":{"KEY":"a"},"jsonPayload":{"labels":{"KEY":"a"}}}': (
        "uncategorized",
        "no_labels",
        None,
    ),
    '{"labels":"{}"}': ("parse_error", "bad_labels", None),
    '{"labels":[]}': ("parse_error", "bad_labels", None),
    '{"labels":{"KEY":"a"}} x': ("parse_error", "not_object", None),
    '[{"labels":{"KEY":"a"}}]': ("parse_error", "not_object", None),
    "{'labels':{'KEY':'a'}}": ("parse_error", "not_object", None),
    "null": ("parse_error", "not_object", None),
    "": ("parse_error", "not_object", None),
}


def test_classify_assigns_status_reason_and_category(lines):
    cases = {
        line.replace("KEY", KEY): expected
        for line, expected in CLASSIFICATION_CASES.items()
    }
    result_df = logs.classify(lines(cases)).select(
        "raw_line", "status", "reason", "category"
    )
    assert {line: tuple(actual) for line, *actual in collect_rows(result_df)} == cases


def test_classify_supports_custom_category_label(lines):
    labels = {"app.kubernetes.io/name": "a", 'say "hi"?': "b", "it's [0]": "c"}
    for label, value in labels.items():
        assert (
            logs.classify(lines([json.dumps({"labels": labels})]), label=label)
            .first()
            .category
            == value
        )


def test_invalid_fields_do_not_affect_valid_fields(lines):
    entry = {
        "timestamp": "yesterday",
        "receiveTimestamp": "2021-04-09T21:00:00+02:00",
        "severity": 3,
        "resource": "pod",
        "insertId": "id",
        "textPayload": {"not": "text"},
        "jsonPayload": {"message": "hello"},
    }
    fields = (
        "entry_time",
        "receive_time",
        "severity",
        "pod_name",
        "insert_id",
        "message",
    )
    result_df = logs.with_fields(lines([json.dumps(entry)]), *fields).select(*fields)
    assert_rows(result_df, [(None, at("2021-04-09T19"), None, None, "id", "hello")])


def test_deduplicates_entries_by_insert_id_and_timestamp(lines):
    raw_lines = [
        log_line("a", "2021-04-09T19:00:00", insert_id="x"),
        log_line("b", "2021-04-09T19:00:00", insert_id="x"),
        log_line("a", "2021-04-09T19:00:00.0", insert_id="x"),
        *[log_line("a", insert_id="x"), "{broken"] * 2,
    ]
    deduplicated_df = logs.deduplicate_entries(lines(raw_lines)).select(
        "line_id", "raw_line", "copies"
    )
    assert_rows(
        deduplicated_df,
        [(0, raw_lines[0], 2), *((i, raw_lines[i], 1) for i in range(2, 7))],
    )


def test_recover_categories_matches_brute_force_search(lines, as_if_large):
    rng = random.Random(6)
    entries = [
        (
            rng.choice(["hot", "hot", "hot", "Hot", "rare"]),
            f"2021-04-09T19:{rng.randrange(20):02}:00",
            category,
        )
        for category in rng.choices([None, "a", "b", ""], [30, 1, 1, 1], k=300)
    ]
    incomplete_lines = [log_line(None, pod="hot"), log_line("z", "2021-04-09T19:00:00")]
    result_df = logs.recover_categories(
        lines([log_line(c, ts, pod=pod) for pod, ts, c in entries] + incomplete_lines)
    )

    expected = []
    for line_id, (pod, ts, category) in enumerate(entries):
        if category is None:
            candidates = [
                (t, i, c)
                for i, (p, t, c) in enumerate(entries)
                if p == pod and t <= ts and c is not None
            ]
            expected.append(
                (line_id, pod, *max(candidates, default=(None, None, None))[1:])
            )
    assert_rows(result_df, expected)


def test_label_usage_counts(lines):
    raw_lines = [
        '{"labels":{"t":"x","t":"y","":null}}',
        f'{{"labels":{{"t":"y","{KEY}":"a"}}}}',
        '{"labels":{"t":{}}}',
    ]
    result_df = logs.label_census(lines([*raw_lines, '{"labels":["t"]}', "{"]))
    assert_rows(result_df, [("t", 3, 2, 1, 2), ("", 1, 0, 0, 1), (KEY, 1, 1, 1, 0)])


def test_export_lag(frame):
    rows = [
        (at(f"2021-04-09T{hour}"), log_line(None, "2021-04-09T19:59:59"))
        for hour in (18, 19, 19, 22)
    ]
    result_df = logs.export_lag(
        frame(
            [*rows, (at("2021-04-09T19"), "{}")], "file_hour timestamp, raw_line string"
        )
    )
    assert_rows(
        result_df.drop("entry_hour"), [(-1, 1, 0.25), (0, 2, 0.75), (3, 1, 1.0)]
    )


def test_stratified_sample_is_complete_deterministic_and_uniform(lines):
    sizes = {f"service-{i}": 100 for i in range(15)} | {"small": 3, "": 20}
    raw_lines = [
        log_line(category) for category, size in sizes.items() for _ in range(size)
    ] + [log_line(None)]
    sample = logs.sample_per_category(lines(raw_lines)).collect()
    assert Counter(row.category for row in sample) == {
        category: min(size, 20) for category, size in sizes.items()
    }
    assert all(
        row.raw_line == raw_lines[row.line_id]
        and row.category_lines == sizes[row.category]
        for row in sample
    )
    assert (
        44
        < fmean(row.line_id % 100 for row in sample if row.category_lines == 100)
        < 55
    )
    assert set(
        logs.sample_per_category(lines(raw_lines).repartition(5)).collect()
    ) == set(sample)
    assert set(logs.sample_per_category(lines(raw_lines), seed=1).collect()) != set(
        sample
    )
