"""Tests for review archive writes, compaction, schema unification and audits."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from siftwell import schemas
from siftwell.jobs import archive as jobs
from siftwell.operators.archive import audit_days
from siftwell.plans.archive import ARCHIVE_CONTROL_TOTALS_SQL, archive_compact
from siftwell.session import temporary_settings
from siftwell.sources.archive import ReviewArchive, RowCountMismatchError
from siftwell.sources.files import FileStore
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    data_folder,
    millis,
    get_physical_plan,
    remove_files,
    collect_rows,
    stopped_at,
    write_reviews,
)


@pytest.fixture
def root(tmp_path):
    return tmp_path / "an archive [1]"


@pytest.fixture
def archive(spark, root):
    return ReviewArchive(spark, str(root))


@pytest.fixture
def small_files(root, archive):
    """Write three small files for each of two days and return their rows."""
    for day in ("20221106", "20221107"):
        for shard in range(3):
            rows = [("same", 1.0, 1), (None, None, None), (day, 2.5, shard)]
            write_reviews(root / f"{day}/reviews-0015.0{shard}", *rows)
    return collect_rows(archive.read_by_day())


def deliveries(frame, timestamps):
    rows = [
        (n, timestamp, timestamp, "u", 1.0, n) for n, timestamp in enumerate(timestamps)
    ]
    return frame(rows, schemas.DELIVERED_REVIEW).withColumn(
        "processing_time", F.unix_seconds("receive_time")
    )


def test_window_writes_are_sharded_and_idempotent(spark, frame, root, archive):
    timestamps = [at("2022-11-06T23:59:59.999999"), at("2022-11-07T00:00")] * 100
    for _ in range(2):
        with temporary_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            archive.add_windows(deliveries(frame, timestamps), "first", shards=3)
    (load_dir,) = root.glob("day=20221107/slot=0000/*")
    assert 1 < len(list(load_dir.glob("*.parquet"))) <= 3
    counts_df = archive.read_by_window().groupBy("day", "slot").count()
    assert_rows(counts_df, [("20221106", "2345", 100), ("20221107", "0000", 100)])


def test_sub_minute_windows_use_distinct_slots(frame, archive):
    archive.add_windows(
        deliveries(frame, [at("2022-11-07") + timedelta(seconds=s) for s in (5, 35)]),
        "a",
        seconds=30,
    )
    assert_rows(archive.read_by_window().select("slot"), [("000000",), ("000030",)])


def test_reads_legacy_and_partitioned_layouts_together(frame, root, archive):
    write_reviews(root / "20221107/reviews-1145.04", ("old", 2.0, 1))
    archive.add_windows(deliveries(frame, [at("2022-11-07T12:01")]), "a")
    assert archive.days() == ["20221107"]
    assert_rows(
        archive.read_by_window().select("url", "slot"), [("old", "1145"), ("u", "1200")]
    )
    assert archive.read(["20221108"]).count() == 0


def test_reads_all_days_in_single_scan(root, archive):
    days = [f"{at('2022-01-01') + timedelta(days=n):%Y%m%d}" for n in range(100)]
    for n, day in enumerate(days):
        write_reviews(
            root
            / (f"{day}/reviews-0015.00" if n % 2 else f"day={day}/slot=0015/load=a/0"),
            (day, 1.0, 1),
        )
    reviews_df = archive.read_by_window()
    assert get_physical_plan(reviews_df).count(") Scan parquet") == 1
    assert_rows(
        reviews_df.select("url", "day", "slot"), [(day, day, "0015") for day in days]
    )


def test_compaction_preserves_rows_and_keeps_source_files_by_default(
    spark, root, archive, small_files
):
    assert jobs.compact(spark, archive.root, ["20221106"]) == [
        jobs.CompactionResult("20221106", 3, 1)
    ]
    assert_rows(archive.read_by_day(), small_files)
    assert len(list(root.glob("2022*/*"))) == 6

    report = jobs.compact(spark, archive.root, retire=remove_files)
    assert report == [
        jobs.CompactionResult("20221106", 1, 1),
        jobs.CompactionResult("20221107", 3, 1),
    ]
    assert not list(root.glob("2022*/*"))
    assert_rows(archive.read_by_day(), small_files)


def test_compacted_day_accepts_late_data_and_can_be_recompacted(
    spark, frame, archive, small_files
):
    jobs.compact(spark, archive.root)
    archive.add_windows(deliveries(frame, [at("2022-11-06T10")]), "late")
    assert archive.read().count() == len(small_files) + 1
    assert jobs.compact(spark, archive.root, ["20221106"]) == [
        jobs.CompactionResult("20221106", 2, 1)
    ]
    assert archive.read().count() == len(small_files) + 1


def test_batch_replay_after_compaction_does_not_duplicate_rows(spark, frame, archive):
    batch_df = deliveries(frame, [at("2022-11-06T10"), at("2022-11-06T11")] * 10)
    archive.add_windows(batch_df, "batch-7")
    jobs.compact(spark, archive.root, retire=remove_files)
    archive.add_windows(batch_df, "batch-7")
    assert archive.read().count() == 20


@pytest.mark.parametrize(
    "method, call", [("move", 1), ("write_text", 1), ("write_text", 2)]
)
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, archive, small_files, method, call
):
    with stopped_at(FileStore, method, call):
        jobs.compact(spark, archive.root, retire=remove_files)
    assert_rows(archive.read_by_day(), small_files)
    assert [
        result.files_after
        for result in jobs.compact(spark, archive.root, retire=remove_files)
    ] == [1, 1]
    assert_rows(archive.read_by_day(), small_files)


def test_rewrite_rejects_row_count_mismatch(archive, small_files):
    files = archive.files()
    with pytest.raises(RowCountMismatchError):
        archive.rewrite(
            archive.read_by_day().dropna(subset="url"), files, dict.fromkeys(files, 9)
        )
    assert archive.files() == files


def test_compacted_snapshot_matches_control_totals(spark):
    folder = data_folder("sf0.001")
    compacted_df = archive_compact(spark, folder)
    assert_matches_sql(
        compacted_df.drop("files_after"), folder, ARCHIVE_CONTROL_TOTALS_SQL
    )
    assert_rows(compacted_df.select("files_after").distinct(), [(1,)])


def test_unify_types_casts_inferred_types_to_common_schema(spark, root, archive):
    write_reviews(root / "20221106/reviews-0000.04", ("a", 4, 1), ("a", 5, 2))
    write_reviews(
        root / "20221106/reviews-0015.04",
        ("b", 3.25, 1667822400000.0),
        ("b", 4.0, None),
    )
    write_reviews(root / "20221107/reviews-0000.04", (None, None, 3))
    report = jobs.unify_types(spark, archive.root)
    assert report == [
        jobs.RetypeResult("20221106", 4, 2),
        jobs.RetypeResult("20221107", 1, 0),
    ]
    expected = [
        ("a", 4.0, 1),
        ("a", 5.0, 2),
        ("b", 3.25, 1667822400000),
        ("b", 4.0, None),
        (None, None, 3),
    ]
    assert_rows(archive.read().drop("processing_time"), expected)


def test_unify_types_rejects_lossy_casts(spark, root, archive):
    write_reviews(root / "20221106/reviews-0000.04", ("a", 4, 1.5))
    with pytest.raises(Exception, match="truncated"):
        jobs.unify_types(spark, archive.root, retire=remove_files)
    assert archive.files()["20221106"].live == ["20221106/reviews-0000.04"]


def test_deduplicate_keeps_earliest_processed_review(frame, archive):
    duplicates = [
        ("20221107/b", "u", 1.0, 5, 20),
        ("20221108/a", "u", 1.0, 5, 10),
        ("20221108/B", "u", 1.0, 5, 10),
    ]
    other_rows = [("20221107/b", "U", 1.0, 5, 20), ("20221107/b", "u", None, 5, 20)]
    for _ in range(2):
        deduplicated_df = jobs.deduplicate(
            frame(duplicates + other_rows, schemas.ARCHIVED_REVIEW), archive.root
        )
    assert_rows(
        deduplicated_df,
        [("u", 1.0, 5, 10, "20221108/B", 3), ("U", 1.0, 5, 20, "20221107/b", 1)],
    )
    assert_rows(
        archive.read_by_day().select("day", "url"),
        [("20221108", "u"), ("20221107", "U")],
    )


def test_audit_counts_each_data_quality_issue(frame):
    midnight = millis("2022-11-06")
    rows = [
        ("20221106", "0000", "u", 0.5, midnight),
        ("20221106", "0014", None, float("nan"), midnight - 1),
        ("20221106", "0015", "u", 3.25, midnight + 86_400_000),
        ("20221106", "0015", "u", None, None),
        ("20221106", "0015", "u", 5.0, -(2**63)),
        ("20221106", "2400", "u", 1.0, midnight),
        ("20220230", "0000", "u", 1.0, midnight),
        ("20221105", None, "u", 1.0, midnight - 1),
    ]
    audit_df = audit_days(
        frame(rows, "day string, slot string, url string, score double, post_time long")
    )
    assert_rows(
        audit_df,
        [
            ("20221106", 5, 1, 1, 1, 2, 2, 1, 94),
            ("20221105", 1, 0, 0, 0, 0, 0, 0, None),
        ],
    )
