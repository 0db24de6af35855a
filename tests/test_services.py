"""Edge case tests for service reports."""

from siftwell.operators import services
from tests.support import assert_rows, at, log_line


def make_hourly_log_lines(category, hour, num_errors, num_non_errors):
    time = f"2021-04-09T{hour:02}:30:00"
    return [log_line(category, time, "CRITICAL")] * num_errors + [
        log_line(category, time)
    ] * num_non_errors


def test_hourly_health(lines):
    time = "2021-04-09T19:00:00"
    pod_by_severity = {"ALERT": "p", "error": "p", "WARNING": "q"}
    logs = [
        log_line("a", time, severity, pod=pod)
        for severity, pod in pod_by_severity.items()
    ]
    logs.append(log_line("a", time, message="X").replace("X", "é"))
    result_df = services.hourly_health(
        lines([*logs, log_line("a"), log_line(None, time)])
    )
    assert_rows(
        result_df, [("a", at(time), 4, len("".join(logs).encode()), 2, 1, 1, 0.25)]
    )


def test_incident_ends_at_healthy_or_empty_hour(lines):
    hours = [(1, 3, 12), (2, 4, 0), (4, 3, 0), (5, 3, 13), (6, 2, 0)]
    result_df = services.incidents(
        lines([line for hour in hours for line in make_hourly_log_lines("a", *hour)])
    )
    expected = [
        (at("2021-04-09T01"), at("2021-04-09T03"), 19, 7),
        (at("2021-04-09T04"), at("2021-04-09T05"), 3, 3),
    ]
    assert_rows(result_df, [("a", *incident, 1.0) for incident in expected])


def test_silences_reports_only_gaps_longer_than_one_hour(lines):
    times = {
        "a": ["00:00:00", "01:00:00", "02:00:00.000001", "02:00:00.000001"],
        "b": ["03:00:00"],
        "c": ["04:00:00"],
    }
    logs = [
        log_line(category, f"2021-04-09T{time}")
        for category, log_times in times.items()
        for time in log_times
    ]
    result_df = services.silences(lines([*logs, log_line(None, "2021-04-10T00:00:00")]))
    resumed_at = at("2021-04-09T02:00:00.000001")
    assert_rows(
        result_df,
        [
            ("a", at("2021-04-09T01"), resumed_at, False),
            ("a", resumed_at, at("2021-04-09T04"), True),
        ],
    )


def test_releases_are_ordered_by_first_occurrence_after_rollback(lines):
    entries = [
        (1, "old", None),
        (2, "new", "ERROR"),
        (2, "New", None),
        (3, "old", "ERROR"),
        (4, None, None),
    ]
    result_df = services.releases(
        lines(
            [
                log_line("a", f"2021-04-09T0{h}:00:00", s, release=r)
                for h, r, s in entries
            ]
        )
    )
    assert_rows(
        result_df.select(
            "release", "error_rate", "previous_release", "previous_error_rate"
        ),
        [("old", 0.5, None, None), ("New", 0.0, "old", 0.5), ("new", 1.0, "New", 0.0)],
    )


def test_error_patterns(lines):
    entries = [
        ("INFO", "lost 1"),
        ("ERROR", "lost 22\ntrace"),
        ("EMERGENCY", "lost 3"),
        ("ERROR", None),
        ("ERROR", ""),
    ]
    logs = [
        log_line("a", "2021-04-09T19:00:00", *entry).replace("EMERG", "\\u0045MERG")
        for entry in entries
    ]
    result_df = services.error_patterns(lines(logs))
    assert_rows(
        result_df.select("pattern", "num_lines", "example_line_id"),
        [("lost #", 2, 1), ("", 1, 4)],
    )


def test_distinctive_words_downweights_words_shared_across_categories(
    lines, as_if_large
):
    messages = {"a": "ok ok ok cart cart Zed add", "b": "ok", None: "cart"}
    logs = [
        log_line(category, message=message) for category, message in messages.items()
    ]
    result_df = services.distinctive_words(lines(logs), count=3).select(
        "category", "position", "word", "weight"
    )
    assert_rows(
        result_df,
        [
            ("a", 1, "cart", 2.0),
            ("a", 2, "ok", 1.5),
            ("a", 3, "Zed", 1.0),
            ("b", 1, "ok", 0.5),
        ],
    )


def test_templates_are_compared_with_previous_release_even_after_rollback(lines):
    entries = [
        ("r1", "got 12 in 3ms"),
        ("r1", "old deadbeef"),
        ("r2", "got x9y in 5ms\ntrace"),
        ("r2", "new deadbeefs"),
    ]
    entries += [("r1", "old abcdefabc"), ("r3", "got 1 in 1ms")]
    logs = [
        log_line("a", f"2021-04-09T19:00:0{n}", message=text, release=r)
        for n, (r, text) in enumerate(entries)
    ]
    expected = [
        ("r2", "r1", "old #", "vanished", 2, 1),
        ("r2", "r1", "new deadbeefs", "appeared", 1, 3),
    ]
    expected += [("r3", "r2", "new deadbeefs", "vanished", 1, 3)]
    assert_rows(services.template_changes(lines(logs)).drop("category"), expected)


def test_request_latency_uses_nearest_rank_percentiles(lines, as_if_large):
    messages = [f"GET /v1/{n}/a2?page={n} 200 {n}ms done" for n in range(1, 22)] + [
        "GET /v1/7/a2 500 9msx"
    ]
    messages += [
        "PUT /1/2/ 204\n 5ms",
        "PUT /1/2/ 204 1234567890ms",
        "GET /x 2000",
        "get /x 200",
        "GET  /x 200",
    ]
    result_df = services.request_latency(
        lines([log_line("a", message=text) for text in messages])
    )
    assert_rows(
        result_df,
        [
            ("a", "GET", "/v1/#/a2", 22, 21, 11, 20, 21, 21),
            ("a", "PUT", "/#/#/", 2, 0, *[None] * 4),
        ],
    )


def test_error_correlation_uses_only_overlapping_hours(lines):
    errors = {
        "a": [0, 1, 2, 2],
        "b": [0, 1, 2],
        "opposite": [2, 1, 0],
        "flat": [1, 1, 1, 1, 0],
        "brief": [0, 2],
    }
    batches = [
        make_hourly_log_lines(name, hour, n, 2 - n)
        for name, counts in errors.items()
        for hour, n in enumerate(counts)
    ]
    logs = [line for batch in batches for line in batch]
    assert_rows(
        services.error_correlation(lines(logs), min_hours=3), [("a", "b", 3, 1.0)]
    )
