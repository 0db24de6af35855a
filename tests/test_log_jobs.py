"""Tests for log discovery, filtering and routing against files on disk. Malformed lines are synthetic."""

import gzip
import logging
from datetime import date

import pytest
from siftwell.hours import HourRange
from siftwell.jobs.discovery import list_categories, read_categories
from siftwell.jobs.replay import replay_quarantine
from siftwell.operators.logs import audit_routing
from siftwell.operators.services import windows_with_errors
from siftwell.sources.text import read_lines
from tests.support import assert_rows, at, log_line, write_file

NINETEEN = at("2021-04-09T19")
TWENTY = at("2021-04-09T20")
BOTH_DAYS = HourRange.whole_days(date(2021, 4, 9), date(2021, 4, 10))
VALID_LIST_NAMES = [
    "a",
    "A",
    "007",
    "team/ledger",
    "café",
    "..",
    "50%",
    "x" * 300,
    "__HIVE_DEFAULT_PARTITION__",
]
INVALID_LIST_NAMES = ["", "web ui"]
UNROUTED_LINES = ["", "{cut", "{cut", log_line(None)]


@pytest.fixture
def tree(tmp_path):
    root = tmp_path / "stdout"
    categorized_lines = [
        log_line(category) for category in ["a", *VALID_LIST_NAMES, *INVALID_LIST_NAMES]
    ]
    write_file(
        root / "2021/04/09/19:00:00_19:59:59_S0.json",
        *categorized_lines,
        *UNROUTED_LINES,
    )
    write_file(root / "2021/04/09/19:00:00_19:59:59_S1.json.tmp", log_line("stray"))
    write_file(root / "2021/04/09/20:00:00_20:59:59_S0.json", f"  {log_line('a')}")
    write_file(root / "2021/04/09/25.json", log_line("misnamed"))
    write_file(root / "2021/04/10/00:00:00_00:59:59_S0.json", log_line("tomorrow"))
    return str(root)


@pytest.fixture
def lists(tmp_path):
    return str(tmp_path / "lists")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def test_discovery_lists_all_categories_and_counts_skipped_lines(
    spark, tree, output, caplog
):
    with caplog.at_level(logging.INFO, "siftwell"):
        result = list_categories(spark, f"{tree}/2021/04/09/19*.json", output)
        list_categories(spark, f"{tree}/2021/04/10/*.json", f"{output}2")
    assert (result.uncategorized, result.parse_errors) == (1, 3)
    assert (
        "Uncategorized logs: 1" in caplog.text
        and "Uncategorized logs: 0" in caplog.text
    )
    assert_rows(
        read_lines(spark, output).select("raw_line"),
        zip(VALID_LIST_NAMES + INVALID_LIST_NAMES),
    )


def test_categories_with_special_characters_round_trip(spark, tmp_path, output):
    categories = ["\ufeffa", "a\nb", "a", ' "a"', '"a"', "[\r\n]"]
    write_file(tmp_path / "odd.json", *map(log_line, categories))
    list_categories(spark, str(tmp_path / "odd.json"), output)
    assert_rows(read_categories(spark, output), zip(categories))
