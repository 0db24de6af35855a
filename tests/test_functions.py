"""Tests for time, text and path column expressions."""

import time
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from siftwell.functions import paths, shapes, text, times
from siftwell.hours import HourRange
from tests.support import at, collect_rows


@pytest.fixture
def check(frame):
    """Return a helper that checks a column expression against an {input: expected} mapping."""

    def assert_expression(expression, cases, data_type="string"):
        input_df = frame([(value,) for value in cases], f"value {data_type}")
        assert (
            dict(collect_rows(input_df.select("value", expression(F.col("value")))))
            == cases
        )

    return assert_expression


def test_parse_rfc3339(check):
    valid_cases = {
        "2021-04-09T19:00:01Z": at("2021-04-09T19:00:01"),
        "2021-04-09t19:00:01.5z": at("2021-04-09T19:00:01.5"),
        "2021-04-09T19:00:01.9999999999Z": at("2021-04-09T19:00:01.999999"),
        "2021-04-09T19:00:01.25+05:30": at("2021-04-09T13:30:01.25"),
        "2021-04-09T19:00:01-23:59": at("2021-04-10T18:59:01"),
        "1969-12-31T23:59:59.5Z": at("1969-12-31T23:59:59.5"),
    }
    invalid_inputs = [
        *(
            "",
            "now",
            "2021-04-09",
            "2021-04-09T19:00:01",
            "2021-04-09T19:00Z",
            "2021-04-09T19:00:01Z\n",
        ),
        *(
            "2021-02-30T00:00:00Z",
            "2021-04-09T24:00:00Z",
            "2021-04-09T19:00:01+24:00",
            "0000-01-01T00:00:00Z",
        ),
    ]
    check(times.parse_rfc3339, valid_cases | dict.fromkeys(invalid_inputs))


def test_period_start_rounds_down_before_and_after_epoch(check):
    cases = {
        at("1969-12-31T23:59:59.999999"): at("1969-12-31T23:55"),
        at("1970-01-01T00:04:59.999999"): at("1970-01-01T00:00"),
        at("1970-01-01T00:05"): at("1970-01-01T00:05"),
    }
    check(lambda ts: times.period_start(ts, 300), cases, "timestamp")


def test_time_labels_use_utc_and_round_trip(check):
    timestamp = at("2022-11-06T01:05:07")
    check(times.day_label, {timestamp: "20221106"}, "timestamp")
    check(times.hour_label, {timestamp: "2022-11-06-01"}, "timestamp")
    check(times.clock_label, {timestamp: "0105"}, "timestamp")
    check(
        lambda ts: times.parse_hour_label(times.hour_label(ts)),
        {timestamp: at("2022-11-06T01")},
        "timestamp",
    )
    check(
        lambda ts: times.clock_label(ts, with_seconds=True),
        {timestamp: "010507"},
        "timestamp",
    )
    check(
        lambda label: times.parse_day_and_clock(F.lit("20221106"), label),
        {"010507": timestamp, "0160": None},
    )


def test_export_hour_is_parsed_from_path(check):
    invalid = [
        "stdout/2021/04/09/24.json",
        "stdout/2021/02/30/01.json",
        "stdout/2021/04/09/x/19.json",
        "0000/01/01/01",
    ]
    check(
        paths.export_hour,
        {"stdout/2021/04/09/19:00:00_S0.json": at("2021-04-09T19")}
        | dict.fromkeys(invalid),
    )


def test_service_folder_names_are_unique_and_length_limited(frame):
    safe = ["basket-api", "007", "team/ledger", "web ui"]
    unsafe = [
        "",
        "..",
        "café",
        "cafè",
        "x" * 999,
        "x" * 998,
        "a\x00",
        "__HIVE_DEFAULT_PARTITION__",
        "a~b",
    ]
    names_df = frame([(name,) for name in safe + unsafe], "name string")
    folders = dict(
        collect_rows(names_df.select("name", paths.service_folder(F.col("name"))))
    )
    assert all(folders[name] == name for name in safe)
    assert all(
        folders[name].isascii() and "~" in folders[name] and len(folders[name]) < 70
        for name in unsafe
    )
    assert len(set(folders.values())) == len(folders)


def test_word_tokenization(check):
    tokens = ["The", "the", "don't", "'tis", "x", "y", "caf", "it", "s", "'"]
    check(text.words, {"The the don't 'tis x2y café it’s '": tokens, " ": []})


def test_listed_names_matches_python_whitespace_split(check):
    unicode_text = "a".join(chr(code_point) for code_point in range(0x3100))
    check(text.listed_names, {unicode_text: unicode_text.split()})


def test_site_of_extracts_normalized_host(check):
    check(
        text.site_of,
        {
            " HTTPS://WWW.Shop.example/Page ": "shop.example",
            "http://a@b@www.www.shop.example:8080?x=@": "www.shop.example",
            "http://shop.example:#top": "shop.example:",
            "https://É.example": "É.example",
            "https://www.:80/": "(none)",
            "\thttp://shop.example": "(none)",
            "ftp://shop.example": "(none)",
            "": "(none)",
        },
    )


def test_message_pattern_keeps_first_line_and_masks_ascii_digits(check):
    check(
        text.message_pattern,
        {"Lost 12 of 3.5 ٣\n\tat line 4": "Lost # of #.# ٣", "": ""},
    )


def test_shape_of_masks_variable_tokens(check):
    check(
        shapes.shape_of,
        {
            "GET /v1/basket/5226 200 67ms": "GET /v1/basket/<*> <*> <*>ms",
            "203.0.113.7 sent id=9d951f44 to pod-7f-a.": "<*> sent id=<*> to <*>.",
            "well-known café": "well-known café",
            "a-" * 50_000: "a-" * 50_000,
        },
    )


def test_shape_of_handles_long_non_bmp_token_in_linear_time(check):
    token = "a-\U0001d400" * 40_000
    start = time.monotonic()
    check(shapes.shape_of, {token: token})
    assert time.monotonic() - start < 15


@pytest.mark.parametrize(
    "day, hour",
    [
        ("20220230", 1),
        ("2022-11-06", 1),
        ("2022116", 1),
        ("20221106", 24),
        ("20221106", -1),
    ],
)
def test_one_hour_rejects_invalid_day_or_hour(day, hour):
    with pytest.raises(ValueError):
        HourRange.one_hour(day, hour)


def test_hour_ranges():
    hours = HourRange(
        datetime(2022, 11, 6, 23, tzinfo=timezone(timedelta(hours=1))),
        datetime(2022, 11, 8),
    )
    assert hours.days() == [date(2022, 11, 6), date(2022, 11, 7)]
    assert hours.within(hours.first_day, hours.first_day).hours() == [
        at("2022-11-06T22"),
        at("2022-11-06T23"),
    ]
    assert HourRange.hour_before(at("2022-11-07T00")) == HourRange.one_hour(
        "20221106", 23
    )
    for start, end in (
        ("2022-11-06T01", "2022-11-06T01"),
        ("2022-11-06T01:30", "2022-11-06T03"),
    ):
        with pytest.raises(ValueError):
            HourRange(at(start), at(end))
