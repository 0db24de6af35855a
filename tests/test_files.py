"""Tests for FileStore, text file I/O and the checkpoint directory."""

import gzip
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from siftwell.session import get_checkpoint_dir, temporary_settings
from siftwell.sources.files import FileStore, spooled
from siftwell.sources.text import read_lines, read_numbered_lines, write_lines
from tests.support import assert_rows, collect_rows, write_file


def texts(spark, pattern):
    return sorted(row.raw_line for row in read_lines(spark, str(pattern)).collect())


def test_file_store_only_removes_paths_it_created(spark, tmp_path):
    write_file(tmp_path / "theirs", "keep")
    store = FileStore(spark, str(tmp_path))
    owned_dir = store.new_folder(str(tmp_path))
    store.write_text(f"{owned_dir}/note", "é")
    assert store.read_text(f"{owned_dir}/note") == "é"
    for unowned_path in (
        tmp_path,
        tmp_path / "theirs",
        f"{owned_dir}/../theirs",
        f"{owned_dir}x",
    ):
        with pytest.raises(PermissionError):
            store.remove([str(unowned_path)])
        with pytest.raises(PermissionError):
            store.move(str(unowned_path), f"{owned_dir}/taken")
    with pytest.raises(PermissionError):
        FileStore(spark, owned_dir).remove([owned_dir])
    store.remove([owned_dir])
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_write_text_does_not_overwrite_existing_file(spark, tmp_path):
    write_file(tmp_path / "taken", "old")
    with pytest.raises(FileExistsError):
        FileStore(spark, str(tmp_path)).write_text(str(tmp_path / "taken"), "new")
    assert [(path.name, path.read_text()) for path in tmp_path.iterdir()] == [
        ("taken", "old\n")
    ]


def test_glob_patterns_support_colons_and_compressed_files(spark, tmp_path):
    write_file(tmp_path / "a/19:00:00_S0.json", "nineteen")
    write_file(tmp_path / "a/19:00:00_S0.json.tmp", "stray")
    write_file(tmp_path / "a/deep/20:00:00_S0.json", "twenty")
    (tmp_path / "a/21.json.gz").write_bytes(gzip.compress(b"zipped\n"))
    assert texts(spark, tmp_path / "a/19:00:00_S0.json") == ["nineteen"]
    assert texts(spark, tmp_path / "*/*.json") == ["nineteen"]
    assert texts(spark, tmp_path / "**/*.{json,gz}") == ["nineteen", "twenty", "zipped"]
    assert texts(spark, tmp_path / "a") == ["nineteen", "stray", "zipped"]
    assert texts(spark, tmp_path / "a/*.csv") == []


def test_read_lines_splits_only_on_line_feeds(spark, tmp_path):
    (tmp_path / "mixed").write_bytes(b"one\r\ntwo\rstill two\n\nunended")
    assert texts(spark, tmp_path) == ["", "one", "two\rstill two", "unended"]


@pytest.mark.parametrize("compression", [None, "gzip"])
def test_write_lines_round_trip(spark, lines, tmp_path, compression):
    edge_cases = ["\ufeff{}", "\ufeff\ufeff\r", "\ufeff", "a\ufeff\ufeff\r"]
    edge_cases += [
        "",
        " padded ",
        "twice",
        "twice",
        "ends in\r",
        "a\rb",
        "\x00é ",
        "x" * 200_000,
    ]
    write_lines(lines(edge_cases), str(tmp_path / "out"), compression)
    assert texts(spark, tmp_path / "out") == sorted(edge_cases)


def test_write_lines_rejects_embedded_line_feeds(lines, tmp_path):
    with pytest.raises(Exception, match="line feed"):
        write_lines(lines(["a\nb"]), str(tmp_path / "out"))


def test_write_lines_fails_if_output_exists(lines, tmp_path):
    write_file(tmp_path / "precious", "keep")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_lines(lines(["new"]), str(tmp_path))
    assert (tmp_path / "precious").exists()


def test_line_ids_are_unique_and_deterministic(spark, tmp_path):
    for name in "abc":
        write_file(tmp_path / name, "same", "same")
    numbered_df = read_numbered_lines(spark, str(tmp_path))
    assert numbered_df.select("line_id").distinct().count() == 6
    assert_rows(numbered_df, collect_rows(numbered_df))


def test_spooled_splits_single_partition_and_cleans_up_on_exit(spark):
    df = spark.range(20_000, numPartitions=1).withColumn(
        "text", F.sha2(F.col("id").cast("string"), 256)
    )
    with temporary_settings(
        spark, {"spark.sql.files.maxPartitionBytes": "64k"}
    ), spooled(df, 2**15) as spooled_df:
        partition_counts_df = spooled_df.groupBy(F.spark_partition_id()).count()
        assert max(row["count"] for row in partition_counts_df.collect()) < 4000
        assert_rows(spooled_df, collect_rows(df))
        (spool_path,) = spooled_df.inputFiles()
    assert not FileStore(spark, spool_path).exists(spool_path)


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    assert (
        get_checkpoint_dir(make_fake_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    assert get_checkpoint_dir(make_fake_session("local[2]", None)).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_fake_session("yarn", None))
