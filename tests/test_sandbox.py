"""Tests for restoring snapshots, including empty snapshots and ones with synthetic unsafe file names."""

from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from siftwell.cli import get_snapshot_queries
from siftwell.plans import archive, words
from siftwell.session import temporary_settings
from siftwell.sources.files import write_partitions
from siftwell.sources.sandbox import Sandbox
from siftwell.sources.text import read_lines
from tests.support import TABLES, assert_rows


@pytest.fixture
def snapshot(tmp_path):
    """Return a helper that writes a snapshot from rows keyed by table name. Omitted tables are empty."""

    def write_snapshot(**rows_by_table):
        for table, schema in TABLES.items():
            records = [
                dict(zip(schema.names, row, strict=True))
                for row in rows_by_table.get(table, [])
            ]
            arrow_table = pa.Table.from_pylist(records, to_arrow_schema(schema))
            pq.write_table(
                arrow_table, tmp_path / f"{table}.parquet", row_group_size=500
            )
        return str(tmp_path)

    return write_snapshot


@pytest.mark.parametrize("name", get_snapshot_queries())
def test_query_returns_no_rows_for_empty_snapshot(spark, snapshot, name):
    assert get_snapshot_queries()[name](spark, snapshot()).collect() == []


def test_large_file_is_restored_in_parts_but_counted_once(spark, snapshot, as_if_large):
    data_dir = snapshot(text_lines=[(i, "large.txt", f"word {i}") for i in range(4000)])
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        sandbox = Sandbox(spark, data_dir)
        sandbox.restore_texts()
        assert len(read_lines(spark, f"{sandbox.texts}/*.txt").inputFiles()) > 1
        assert_rows(words.stream_word_count(spark, data_dir), [("word", 4000, 1)])


@pytest.mark.parametrize("scattered", [False, True])
def test_restore_logs_shuffles_only_when_files_are_scattered_across_partitions(
    spark, snapshot, scattered
):
    hours = [i % 20 if scattered else i // 400 for i in range(8000)]
    rows = [
        (i, f"stdout/2021/04/09/{hour:02d}.json", f"line {i}")
        for i, hour in enumerate(hours)
    ]
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "4000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with Sandbox(spark, snapshot(log_lines=rows)) as sandbox:
        write_spy = mock.Mock(wraps=write_partitions)
        with temporary_settings(spark, split_conf), mock.patch(
            "siftwell.sources.sandbox.write_partitions", write_spy
        ):
            sandbox.restore_logs()
        restored_df = read_lines(spark, f"{sandbox.logs}/**/*.json")
        assert write_spy.called == scattered
        assert len(restored_df.inputFiles()) <= 40
        assert_rows(sandbox.with_captured_paths(restored_df), [row[1:] for row in rows])


def test_compaction_handles_malformed_day_partition_names(spark, snapshot):
    paths = [
        "20221106/a",
        "20221106/b/c",
        "20221106",
        "",
        "/x",
        "../x",
        "_a b%/x",
        "day=1/x",
    ]
    result_df = archive.archive_compact(
        spark, snapshot(review_archive=[(path, "u", 1.0, 0, 0) for path in paths])
    )
    expected = [("20221106", 3), ("", 2), ("..", 1), ("_a b%", 1), ("day=1", 1)]
    assert_rows(
        result_df.select("day", "num_rows", "files_before", "files_after"),
        [(d, n, n, 1) for d, n in expected],
    )
