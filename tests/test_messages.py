"""Tests for parsing, validating and publishing review messages. Malformed payloads are synthetic."""

import json
import math
import random
from datetime import timedelta

import pytest

from siftwell import schemas
from siftwell.functions.times import MAX_EPOCH_MILLIS, MIN_EPOCH_MILLIS
from siftwell.jobs import messages as jobs
from siftwell.operators.messages import (
    validate_messages,
    delay_quantiles,
    parse_reviews,
    reconcile_clocks,
    repeat_rates,
)
from siftwell.plans.messages import PUBLISHED_VALUES_SQL, reviews_publish_replay
from siftwell.sources import tables
from siftwell.sources.topic import from_kafka, read_messages, stream_messages
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    data_folder,
    millis,
    payload,
    collect_rows,
)

NOON = at("2022-11-07T12:00")

REASON_BY_PAYLOAD = {
    None: "empty",
    b"": "empty",
    b'{"url": "\xff", "review": 1, "post_time": 1}': "bad_utf8",
    b'{"url": "\xed\xa0\x80", "review": 1, "post_time": 1}': "bad_utf8",
    b" ": "not_object",
    b'{"url": "u", "review": NaN, "post_time": 1}': "not_object",
    b'{"url": "u", "review": 1, "post_time": 1} x': "not_object",
    b"{}": "bad_url",
    b'{"url": 404, "review": "1"}': "bad_url",
    b'{"URL": "u", "review": 1, "post_time": 1}': "bad_url",
    b'{"url": "u", "review": "4.5", "post_time": 1}': "bad_review",
    b'{"url": "u", "review": true, "post_time": 1}': "bad_review",
    b'{"url": "u", "review": 1e999, "post_time": 1}': "bad_review",
    b'{"url": "u", "review": 1}': "bad_post_time",
    b'{"url": "u", "review": 1, "post_time": 1.0}': "bad_post_time",
    b'{"url": "u", "review": 1, "post_time": 1e3}': "bad_post_time",
    b'{"url": "u", "review": 1, "post_time": 253402300800000}': "bad_post_time",
    b'{"url": "u", "review": 1, "post_time": 253402300799999}': None,
    b'{"url": "", "review": -1, "post_time": -62135596800000}': None,
    b'{"url": 1, "url": "u",\n"review": 4, "post_time": 1, "more": {}}': None,
}


@pytest.fixture
def messages(frame):
    return lambda payloads: frame(
        [(i, body, NOON, NOON) for i, body in enumerate(payloads)], schemas.MESSAGE
    )


def test_validate_messages_assigns_rejection_reasons(messages):
    rows = (
        validate_messages(messages(REASON_BY_PAYLOAD)).orderBy("message_id").collect()
    )
    assert [row.reason for row in rows] == list(REASON_BY_PAYLOAD.values())


def reference_parse_review(body):
    """Parse a payload with Python's json module, returning None if it is not a valid review."""
    try:
        url, score, post_time = map(
            json.loads(body.decode()).get, ("url", "review", "post_time")
        )
    except (ValueError, AttributeError):
        return None
    has_valid_types = (
        type(url) is str and type(score) in (int, float) and type(post_time) is int
    )
    is_valid = (
        has_valid_types
        and math.isfinite(score)
        and MIN_EPOCH_MILLIS <= post_time <= MAX_EPOCH_MILLIS
    )
    return (url, float(score), post_time) if is_valid else None


def test_parse_reviews_matches_python_parser_on_fuzzed_payloads(messages):
    rng = random.Random(12)
    mutations = [
        b"",
        b"\xff",
        "é".encode(),
        *(bytes([code]) for code in b'{}":,\\ \n\x7f0123e.-'),
    ]
    payloads = []
    for _ in range(20_000):
        body = payload("a/b", 4.5, 1667822401053)
        for _ in range(rng.randint(1, 2)):
            offset = rng.randint(0, len(body))
            body = (
                body[:offset]
                + rng.choice(mutations)
                + body[offset + rng.randint(0, 1) :]
            )
        payloads.append(body)
    expected = [
        (i, *review)
        for i, body in enumerate(payloads)
        if (review := reference_parse_review(body))
    ]
    assert 1000 < len(expected) < 19_000
    assert_rows(
        parse_reviews(messages(payloads)).select(
            "message_id", "url", "score", "post_time"
        ),
        expected,
    )


def test_parse_reviews_casts_fields_and_adds_receive_time_in_epoch_seconds(frame):
    received = at("1970-01-01T00:00:09.999")
    df = parse_reviews(
        frame(
            [(7, b'{"url":"a\\/b","review":4,"post_time":1}', NOON, received)],
            schemas.MESSAGE,
        )
    )
    assert_rows(df, [(7, NOON, received, "a/b", 4.0, 1, 9)])


def test_strict_parsing_fails_on_first_invalid_message(messages):
    assert parse_reviews(messages([payload("u", 1)]), strict=True).count() == 1
    with pytest.raises(Exception, match="message 1 is invalid: bad_url"):
        parse_reviews(messages([payload("u", 1), b"{}"]), strict=True).collect()


def test_quarantine_preserves_raw_payloads_and_is_idempotent(spark, messages, tmp_path):
    messages_df = messages([b"\xff", b"\xff", None, payload("u", 1)])
    for _ in range(2):
        assert jobs.quarantine_rejects(messages_df, str(tmp_path)) == {
            "bad_utf8": 2,
            "empty": 1,
        }
    quarantined_df = jobs.read_rejects(spark, str(tmp_path)).select(
        "message_id", "payload"
    )
    assert_rows(quarantined_df, [(0, b"\xff"), (1, b"\xff"), (2, None)])


def test_valid_messages_are_not_quarantined(messages, tmp_path):
    assert jobs.quarantine_rejects(messages([payload("u", 1)]), str(tmp_path)) == {}


def test_published_reviews_round_trip(spark, reviews, tmp_path):
    valid = [
        (' "q"\\\n\x00 é😀 ', 0.1 + 0.2, -5),
        ("", 1e-300, 0),
        ("u", -1.5e300, 1),
        ("u", -1.5e300, 1),
    ]
    invalid = [
        (None, 1.0, 1),
        ("u", float("nan"), 1),
        ("u", None, 1),
        ("u", 1.0, None),
        ("u", 1.0, 2**62),
    ]
    for _ in range(2):
        assert jobs.republish(reviews(valid + invalid), str(tmp_path)) == len(valid)
    parsed_df = parse_reviews(read_messages(spark, str(tmp_path)), strict=True)
    assert sorted(
        collect_rows(parsed_df.select("url", "score", "post_time"))
    ) == sorted(valid * 2)
    assert parsed_df.select("message_id").distinct().count() == 2 * len(valid)


def test_archive_replay_publishes_all_valid_reviews(spark):
    data_dir = data_folder("sf0.001")
    assert_matches_sql(
        reviews_publish_replay(spark, data_dir).drop("payload"),
        data_dir,
        PUBLISHED_VALUES_SQL,
    )


def test_backfill_overwrites_only_affected_windows(spark, frame, tmp_path):
    def run_backfill(*minutes_and_scores):
        events = [
            (NOON + timedelta(minutes=minute), score)
            for minute, score in minutes_and_scores
        ]
        rows = [(0, payload("u", score), ts, ts) for ts, score in events]
        jobs.backfill_window_stats(frame(rows, schemas.MESSAGE), str(tmp_path), 60)

    run_backfill((0, 1), (1, 1))
    run_backfill((1, 2), (1.5, 4), (2, 5))
    run_backfill((1, 2), (1.5, 4), (2, 5))
    stats_df = (
        tables.window_stats(spark, str(tmp_path))
        .read()
        .select("window_start", "num_reviews", "score")
    )
    assert_rows(
        stats_df,
        [
            (NOON, 1, 1.0),
            (at("2022-11-07T12:01"), 2, 3.0),
            (at("2022-11-07T12:02"), 1, 5.0),
        ],
    )


def test_reconcile_clocks_reports_boundary_crossing_reviews_in_both_hours(messages):
    posted = ["2022-11-07T11:59:59.999", "2022-11-07T12:00"]
    messages_df = messages(
        [
            *(payload("u", 1, millis(ts)) for ts in posted),
            payload("calm", 1, millis(posted[1])),
        ]
    )
    expected = [("u", at("2022-11-07T11"), 0, 1, 0, 1), ("u", NOON, 2, 1, 1, 0)]
    assert_rows(reconcile_clocks(parse_reviews(messages_df)), expected)


@pytest.mark.parametrize("count", [1, 7, 30_000])
def test_delay_quantiles_are_within_rank_error_tolerance(frame, count):
    delays = sorted(random.Random(3).sample(range(-1000, 10**12), count))
    rows = [
        (0, NOON, NOON, "u", 1.0, millis("2022-11-07T12:00") - delay)
        for delay in delays
    ]
    stages = {
        row.stage: row
        for row in delay_quantiles(
            frame(rows, schemas.DELIVERED_REVIEW).repartition(9)
        ).collect()
    }
    publish_stats = stages["publish"]
    assert (
        publish_stats.num_reviews,
        publish_stats.max_ms,
        stages["receive"].p99_ms,
    ) == (count, delays[-1], 0)
    for quantile, estimate in (
        (0.5, publish_stats.p50_ms),
        (0.95, publish_stats.p95_ms),
        (0.99, publish_stats.p99_ms),
    ):
        assert abs(delays.index(estimate) + 1 - quantile * count) <= 0.002 * count + 1


def test_kafka_records_get_distinct_ids(spark, frame):
    schema = "partition int, offset long, value binary, timestamp timestamp"
    messages_df = from_kafka(
        frame([(0, 1, b"a", NOON), (1, 0, b"b", NOON), (1, 1, None, NOON)], schema)
    )
    assert messages_df.schema.simpleString() == schemas.MESSAGE.simpleString()
    assert messages_df.select("message_id").distinct().count() == 3
    with pytest.raises(ValueError, match="kafka://servers/topic"):
        stream_messages(spark, "kafka://broker.example")


def make_deliveries(frame, rows):
    """Build delivered reviews from (message ID, URL, publish time, receive time), with times in seconds after noon."""
    records = [
        (
            key,
            NOON + timedelta(seconds=pub),
            NOON + timedelta(seconds=recv),
            url,
            1.0,
            0,
        )
        for key, url, pub, recv in rows
    ]
    return frame(records, schemas.DELIVERED_REVIEW)


def test_repeat_rates_separates_broker_redeliveries_from_producer_duplicates(frame):
    rows = [
        (1, "a", 0, 0),
        (1, "a", 0, 5),
        (1, "a", 0, 9),
        (2, "a", 4000, 4000),
        (3, "b", 1, 1),
        (4, "c", 3600, 3600),
    ]
    assert_rows(
        repeat_rates(make_deliveries(frame, rows)),
        [(NOON, 2, 2, 1, 0.6), (at("2022-11-07T13"), 1, 0, 0, 0.0)],
    )
