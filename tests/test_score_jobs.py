"""Tests for loading and maintaining the hourly score table."""

import logging
from datetime import date

import pytest

from siftwell import schemas
from siftwell.hours import HourRange
from siftwell.jobs import scores as jobs
from siftwell.operators.scores import (
    missing_hours,
    roll_up_scores,
    stale_hours,
    totals_and_counts,
)
from siftwell.sources import tables
from tests.support import assert_rows, at, millis, collect_rows, write_reviews

HOUR_19_START = at("2022-11-06T19")
HOUR_19_SCORES = [("a", 2, 4.5, HOUR_19_START), ("b", 1, 0.5, HOUR_19_START)]
BOTH_DAYS = HourRange.whole_days(date(2022, 11, 6), date(2022, 11, 7))


@pytest.fixture
def archive(tmp_path):
    root = tmp_path / "archive"
    write_reviews(
        root / "20221106/reviews-1900.04",
        ("a", 1.0, millis("2022-11-06T18:59:59.999")),
        ("a", 4.0, millis("2022-11-06T19:00")),
        ("a", 5.0, millis("2022-11-06T19:59:59.999")),
        ("b", 0.5, millis("2022-11-06T19:30")),
        ("b", 3.0, millis("2022-11-06T20:00")),
        ("b", float("nan"), millis("2022-11-06T19:30")),
        (None, 1.0, millis("2022-11-06T19:30")),
        ("b", 1.0, 2**63 - 1),
    )
    write_reviews(
        root / "20221107/reviews-0000.04", ("c", 2.0, millis("2022-11-06T23:59:59.9"))
    )
    return str(root)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def table(spark, output):
    return tables.hourly_scores(spark, output)


def test_load_hour_overwrites_only_target_hour(spark, archive, output, table):
    for hour in (19, 20, 19, 3):
        jobs.load_hour(spark, archive, "20221106", hour, output)
    assert_rows(table.read(), [*HOUR_19_SCORES, ("b", 1, 3.0, at("2022-11-06T20"))])


def test_append_mode_keeps_rows_from_both_runs(spark, archive, output, table):
    for _ in range(2):
        jobs.load_hour(spark, archive, "20221106", 19, output, append=True)
    assert_rows(table.read(), HOUR_19_SCORES * 2)


@pytest.mark.parametrize(
    "match, hour", [("hour_of_day", "2022-11-07T23"), ("post_time", "2022-11-06T23")]
)
def test_match_mode_determines_hour_of_review_archived_after_midnight(
    spark, archive, output, table, match, hour
):
    for day in ("20221106", "20221107", "20221108"):
        jobs.load_hour(spark, archive, day, 23, output, match)
    assert_rows(table.read(), [("c", 1, 2.0, at(hour))])


def test_load_hour_skips_other_day_partitions_and_logs_result(
    spark, tmp_path, archive, output, caplog
):
    (tmp_path / "archive/20221107/reviews-0015.00").write_text(
        "made-up garbage that is not Parquet"
    )
    with caplog.at_level(logging.INFO, "siftwell"):
        jobs.load_hour(spark, archive, "20221106", 19, output, logged_urls=1)
    assert (
        "'a': 2 reviews, mean 4.500" in caplog.text
        and "of which 1 are not logged" in caplog.text
    )


def test_loads_mixed_schemas_into_named_table_without_modifying_archive(
    spark, tmp_path, archive
):
    post_time = millis("2022-11-06T19:20")
    write_reviews(tmp_path / "archive/20221106/reviews-1915.04", ("a", 3, post_time))
    write_reviews(
        tmp_path / "archive/20221106/reviews-1930.04",
        ("b", 1.5, float(post_time)),
        ("b", 1.0, 1e300),
    )
    write_reviews(tmp_path / "archive/20221106/reviews-1945.04", (None, None, None))
    files_before = sorted(tmp_path.rglob("*"))
    for hour in (19, 20, 19):
        jobs.load_hour(spark, archive, "20221106", hour, "default.past_scores")
    expected = [
        ("a", 3, 4.0, HOUR_19_START),
        ("b", 2, 1.0, HOUR_19_START),
        ("b", 1, 3.0, at("2022-11-06T20")),
    ]
    assert_rows(spark.table("past_scores"), expected)
    assert sorted(tmp_path.rglob("*")) == files_before


def test_existing_rows_are_preserved_when_archive_partition_or_root_is_missing(
    spark, frame, archive, output, table
):
    existing_rows = [("old", 7, 1.0, at("2022-11-05T19"))]
    table.append(frame(existing_rows, schemas.HOURLY_SCORES))
    jobs.load_hour(spark, archive, "20221105", 19, output)
    jobs.rescore_days(spark, archive, ["20221105"], output)
    jobs.catch_up(
        spark, archive, HourRange(at("2022-11-01"), at("2022-11-06T18")), output
    )
    with pytest.raises(FileNotFoundError):
        jobs.replace_hours(
            spark, f"{archive}-typo", HourRange.one_hour("20221105", 19), output
        )
    assert_rows(table.read(), existing_rows)


def test_catch_up_loads_only_requested_hours(spark, archive, output, table):
    jobs.catch_up(spark, archive, HourRange.one_hour("20221106", 19), output)
    assert_rows(table.read(), HOUR_19_SCORES)


@pytest.mark.parametrize("filed_within_days", [None, 1])
def test_replace_hours_also_clears_hours_without_reviews(
    spark, frame, archive, output, table, filed_within_days
):
    out_of_range = [(None, 1, 1.0, at("2022-11-06T18"))] * 2 + [
        ("a", 9, 1.0, at("2022-11-08T01"))
    ]
    in_range = [
        ("gone", 9, 1.0, HOUR_19_START),
        ("a", 9, 1.0, HOUR_19_START),
        ("a", 9, 1.0, at("2022-11-07T05")),
    ]
    table.append(frame(out_of_range + in_range, schemas.HOURLY_SCORES))
    for _ in range(2):
        jobs.replace_hours(
            spark,
            archive,
            HourRange(HOUR_19_START, at("2022-11-08T01")),
            output,
            filed_within_days,
        )
    later_scores = [
        ("b", 1, 3.0, at("2022-11-06T20")),
        ("c", 1, 2.0, at("2022-11-06T23")),
    ]
    assert_rows(table.read(), out_of_range + HOUR_19_SCORES + later_scores)


def test_merging_late_reviews_is_idempotent(frame, reviews, output, table):
    table.append(
        frame(
            [("a", 3, 2.0, HOUR_19_START), ("b", 3, 0.1, HOUR_19_START)],
            schemas.HOURLY_SCORES,
        )
    )
    late_reviews_df = reviews([("a", 4.0, millis("2022-11-06T19:10")), ("new", 1.0, 5)])
    assert [
        jobs.merge_reviews(late_reviews_df, output, "monday") for _ in range(2)
    ] == [True, False]
    expected = [
        ("a", 4, 2.5, HOUR_19_START),
        ("b", 3, 0.1, HOUR_19_START),
        ("new", 1, 1.0, at("1970-01-01")),
    ]
    assert sorted(collect_rows(table.read())) == expected


def test_repair_keeps_valid_row_with_most_reviews(spark, frame, output, table):
    duplicates = [
        ("a", 2, 5.0),
        ("a", 3, 1.0),
        ("a", 3, 2.0),
        ("a", 9, float("inf")),
        ("b", 1, 1.0),
        ("b", 1, 1.0),
    ]
    invalid_rows = [(None, 1, 1.0), ("c", 0, 1.0)]
    table.append(
        frame(
            [(*row, HOUR_19_START) for row in duplicates + invalid_rows],
            schemas.HOURLY_SCORES,
        )
    )
    result = jobs.repair(spark, output)
    assert result.rows_removed == 6
    assert_rows(
        result.kept,
        [("a", 3, 2.0, HOUR_19_START, 3, True), ("b", 1, 1.0, HOUR_19_START, 2, False)],
    )
    assert_rows(
        table.read(), [("a", 3, 2.0, HOUR_19_START), ("b", 1, 1.0, HOUR_19_START)]
    )


def test_missing_hours(frame, as_if_large):
    times = [
        "1969-12-31T22:30",
        "1970-01-01T00",
        "1970-01-01T01",
        "1970-01-01T01",
        "1970-01-02T01",
    ]
    gaps_df = missing_hours(
        frame([(None, 0, 0.0, at(time)) for time in times], schemas.HOURLY_SCORES)
    )
    assert_rows(
        gaps_df,
        [
            (at("1969-12-31T23"), at("1970-01-01"), 1),
            (at("1970-01-01T02"), at("1970-01-02T01"), 23),
        ],
    )


def test_stale_hours_reports_differences_between_table_and_archive(frame, reviews):
    hour_20_start = at("2022-11-06T20")
    post_time = millis("2022-11-06T19:30")
    stored = [
        ("same", 1, 2.0, HOUR_19_START),
        ("changed", 1, 2.0, HOUR_19_START),
        ("extra", 5, 1.0, HOUR_19_START),
    ]
    archived = [
        ("same", 2.0, post_time),
        ("changed", 3.0, post_time),
        ("missing", 1.0, post_time),
    ]
    stored.append(("current", 1, 1.0, hour_20_start))
    archived.append(("current", 1.0, post_time + 1_800_000))
    result_df = stale_hours(
        frame(stored, schemas.HOURLY_SCORES), reviews(archived), BOTH_DAYS
    )
    assert_rows(result_df, [(HOUR_19_START, 7, 3, 1, 1, 1)])


def test_rollup_weights_by_count_and_deduplicates_reruns(frame):
    nov_6 = date(2022, 11, 6)
    nov_7 = date(2022, 11, 7)
    stored = [
        ("a", 3, 1.0, HOUR_19_START),
        ("a", 2, 5.0, HOUR_19_START),
        ("b", 1, 3.0, HOUR_19_START),
    ]
    stored.append(("a", 1, 5.0, at("2022-11-07")))
    by_url_and_day = [("a", nov_6, 3, 1.0), ("a", nov_7, 1, 5.0), ("b", nov_6, 1, 3.0)]
    expected = [("url_day", *row) for row in by_url_and_day] + [
        ("url", "a", None, 4, 2.0),
        ("url", "b", None, 1, 3.0),
    ]
    expected += [
        ("day", None, nov_6, 4, 1.5),
        ("day", None, nov_7, 1, 5.0),
        ("all", None, None, 5, 2.2),
    ]
    assert_rows(roll_up_scores(frame(stored, schemas.HOURLY_SCORES)), expected)


def test_reports_on_an_empty_table_are_empty(table):
    assert (
        missing_hours(table.read()).count() == roll_up_scores(table.read()).count() == 0
    )


def test_totals_include_urls_without_scores(reviews):
    rows = [
        ("a", 1.0, None),
        ("a", 2.0, 0),
        ("a", float("-inf"), 0),
        ("b", None, 0),
        (None, 1.0, 0),
    ]
    assert_rows(
        totals_and_counts(reviews(rows)),
        [("a", 3, 2, 3.0, 1.5), ("b", 1, 0, None, None)],
    )
