"""Helpers for building small inputs and comparing results."""

import io
import itertools
import json
import math
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from siftwell import schemas
from siftwell.functions.times import epoch_millis
from siftwell.operators.logs import CATEGORY_LABEL, RELEASE_LABEL

TABLES = {
    "log_lines": schemas.NUMBERED_LINE,
    "category_lists": schemas.CATEGORY_LIST,
    "review_messages": schemas.MESSAGE,
    "review_archive": schemas.ARCHIVED_REVIEW,
    "score_history": schemas.SCORE_HISTORY,
    "text_lines": schemas.NUMBERED_LINE,
    "documents": schemas.DOCUMENT,
}


def data_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def millis(timestamp: str) -> int:
    return epoch_millis(at(timestamp))


def log_line(
    category: str | None = None,
    time: str | None = None,
    severity: str | None = None,
    message: str | None = None,
    pod: str | None = None,
    release: str | None = None,
    insert_id: str | None = None,
) -> str:
    """Build a synthetic JSON log entry with only the given fields populated."""
    labels = {
        key: value
        for key, value in ((CATEGORY_LABEL, category), (RELEASE_LABEL, release))
        if value is not None
    }
    fields = {
        "labels": labels,
        "timestamp": time and f"{time}Z",
        "severity": severity,
        "textPayload": message,
        "resource": pod and {"labels": {"pod_name": pod}},
        "insertId": insert_id,
    }
    return json.dumps(
        {name: value for name, value in fields.items() if value is not None}
    )


def payload(url: str, score: float, post_time: int = 0) -> bytes:
    return json.dumps({"url": url, "review": score, "post_time": post_time}).encode()


def write_file(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def write_reviews(path: Path, *reviews: tuple) -> None:
    """Write (url, score, post_time) rows to a single Parquet file with an inferred schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    rows = [
        {"url": url, "score": score, "post_time": time, "processing_time": 0}
        for url, score, time in reviews
    ]
    pq.write_table(pa.Table.from_pylist(rows), path)


def count_rows_on_disk(folder: Path | str) -> int:
    """Count the rows in all Parquet files under a folder, including files that are not live."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")
    )


def remove_files(paths: list[str]) -> None:
    """Delete files created by a test. Used as the `retire` callback."""
    for path in paths:
        os.remove(path)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples, converting timestamps to UTC."""
    return [
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row)
        for row in df.collect()
    ]


def _sort_key(row: Sequence) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_rows(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that a DataFrame contains exactly the expected rows, including duplicates, in any order."""
    actual_rows = sorted(collect_rows(df), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def run_sql(folder: str, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement against a snapshot and return the column names and rows."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        result = connection.sql(statement)
        columns = list(result.columns)
        rows = result.fetchall()
    return columns, [
        tuple(v.replace(tzinfo=UTC) if isinstance(v, datetime) else v for v in row)
        for row in rows
    ]


def assert_matches_sql(df: DataFrame, folder: str, statement: str) -> None:
    columns, rows = run_sql(folder, statement)
    assert df.columns == columns
    assert_rows(df, rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan of a DataFrame."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


class Stopped(Exception):
    """Raised to simulate a process crash partway through an operation."""


@contextmanager
def stopped_at(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Inject a crash just before the nth call to a method and assert that the block fails with it."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args: object, **kwargs: object) -> object:
        if next(call_counter) == call:
            raise Stopped(f"Stopped before {method}")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, fail_on_nth_call), pytest.raises(
        Exception, match=f"Stopped before {method}"
    ):
        yield


def remove_last_commit(checkpoint: str) -> None:
    """Delete the latest checkpoint commit to simulate a failure after the write, so the stream replays that batch."""
    commits_dir = Path(checkpoint, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks stored on executors."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
