"""A sandbox that recreates a snapshot's original directory trees and topic so that jobs can run against them."""

import posixpath
import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell import schemas
from siftwell.functions.paths import archive_day, decoded_path, relative_path
from siftwell.operators.joins import join_lookup
from siftwell.session import get_checkpoint_dir
from siftwell.sources import tables, topic
from siftwell.sources.archive import ReviewArchive
from siftwell.sources.files import (
    FileStore,
    glob_escape,
    needs_repartition,
    unique_name,
    write_partitions,
    write_partitions_unshuffled,
)
from siftwell.sources.snapshot import LOG_EXPORT, Snapshot
from siftwell.sources.text import to_stored_line

# Matches short relative paths whose segments start with a letter or digit, ruling out path traversal and names Spark
# hides. Only the last segment has a dot: an object store may contain both a and a/b, but a file system cannot.
_SAFE_PATH_PATTERN = (
    r"\A(?=[ -~]{1,70}\z)(?:[A-Za-z0-9][\w-]*/)*[A-Za-z0-9][^/]*\.[^/]*\z"
)

# File extensions that cause Spark to decompress or skip a file.
_RESERVED_SUFFIX_PATTERN = r"\.(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|_COPYING_)\z"

_CHUNK_MARKER = "~piece"


def _sanitize_path(path: Column) -> Column:
    """Return the path if it is safe to create, otherwise a sanitized path that the jobs' patterns treat the same."""
    folder = F.regexp_extract(path, r"\A((?:[A-Za-z0-9][\w-]{0,15}/){0,4})[^/]*\z", 1)
    folder = F.when(path.contains("/") & (folder == ""), "misplaced/").otherwise(folder)
    name = F.regexp_replace(F.substring_index(path, "/", -1), r"\A[_.]|[^\w.-]", "-")
    extension = F.when(path.endswith(".json"), ".json").otherwise(".txt")
    sanitized = F.concat(
        folder, F.left(name, F.lit(40)), F.lit("-"), F.md5(path), extension
    )
    return F.when(
        path.rlike(_SAFE_PATH_PATTERN) & ~path.rlike(_RESERVED_SUFFIX_PATTERN), path
    ).otherwise(sanitized)


def _chunk_name(path: str, chunk_index: int) -> str:
    """Return a chunk's path. Chunk 0 uses the original path; later chunks append a marker, index and the extension."""
    return (
        f"{path}{_CHUNK_MARKER}{chunk_index}{posixpath.splitext(path)[1]}"
        if chunk_index
        else path
    )


def original_file_path(path: Column | str) -> Column:
    """Strip the chunk suffix, if any, from a restored file's path."""
    return F.regexp_replace(path, rf"{_CHUNK_MARKER}\d+[^/]*\z", "")


class Sandbox:
    """A new folder under ``spark.checkpoint.dir``, to be used in a ``with`` block.

    Unpacked inputs go when the block ends. What jobs have stored stays until the program does, so that frames
    which read it can be returned.

    ``restore_*`` unpack a table at once. ``deliver_*`` unpack it in two halves and yield after each, so that
    a stream can be stopped and restarted in between.
    """

    def __init__(self, spark: SparkSession, snapshot_folder: str) -> None:
        self.spark = spark
        self.snapshot = Snapshot(spark, snapshot_folder)
        checkpoint_dir = get_checkpoint_dir(spark)
        self._store = FileStore(spark, checkpoint_dir)
        self._root = self._store.temporary_folder(checkpoint_dir, "sandbox-")
        # Log file names contain colons, which HDFS does not allow.
        self._colon = (
            ":" if self._store.qualify(self._root).startswith("file:") else "%3A"
        )

        self.logs = self.path("logs")
        self.log_export = f"{self.logs}/{LOG_EXPORT}"
        self.lists = self.path("lists")
        self.texts = self.path("texts")
        self.topic = self.path("topic")
        self.archive = self.path("archive")
        self.table = self.path("table")
        self.output = self.path("output")
        self.checkpoint = self.path("checkpoint")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self.remove([self.logs, self.texts, self.topic])

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def ensure_folder(self, folder: str) -> None:
        self._store.ensure_folder(folder)

    def remove(self, paths: list[str]) -> None:
        """Delete files in this sandbox. Can be passed to jobs as their ``RetireCallback``."""
        self._store.remove(paths)

    def _unpack(
        self,
        df: DataFrame,
        keys: list[str],
        file_format: str,
        folder: str,
        build_path: Callable[..., str],
        regroup: bool,
    ) -> None:
        """Write one file per value of ``keys`` to ``build_path(*values)``, in chunks if its rows span several tasks."""
        self._store.ensure_folder(folder)
        with self._store.draft_folder(self._root) as temp_dir:
            if regroup:
                write_partitions(df, temp_dir, keys, file_format, replace=False)
            else:
                write_partitions_unshuffled(df, temp_dir, keys, file_format)
            chunk_counts: Counter[str] = Counter()
            for part_file in self._store.glob(
                glob_escape(temp_dir) + "/*=*" * len(keys) + "/part-*"
            ):
                segments = part_file.split("/")[-len(keys) - 1 :]
                path = build_path(
                    *(segment.partition("=")[2] for segment in segments[:-1])
                )
                self._store.move(
                    posixpath.join(temp_dir, *segments),
                    f"{folder}/{_chunk_name(path, chunk_counts[path])}",
                )
                chunk_counts[path] += 1

    def _unpack_lines(self, lines: DataFrame, folder: str) -> None:
        output_df = lines.select(
            to_stored_line(F.col("raw_line")),
            _sanitize_path(F.col("file_path")).alias("file"),
        )
        regroup = needs_repartition(lines, "file_path")
        self._unpack(
            output_df,
            ["file"],
            "text",
            folder,
            lambda file: unquote(file).replace(":", self._colon),
            regroup,
        )

    def _deliver_files(self, lines: DataFrame, folder: str) -> Iterator[None]:
        in_first_batch = F.xxhash64("file_path") < 0
        for batch_filter in (in_first_batch, ~in_first_batch):
            self._unpack_lines(lines.filter(batch_filter), folder)
            yield

    def restore_logs(self) -> None:
        """Restore the log files under ``logs``, with the hourly export at ``log_export``."""
        self.ensure_folder(self.log_export)
        self._unpack_lines(self.snapshot.log_lines(), self.logs)

    def with_captured_paths(self, lines: DataFrame) -> DataFrame:
        """Map the ``file_path`` of lines read from ``logs`` back to the original path in the snapshot."""
        restored_path = original_file_path(
            decoded_path(relative_path("file_path", self._store.qualify(self.logs)))
        )
        path_lookup = self.snapshot.log_lines().select("file_path").distinct()
        path_lookup = path_lookup.withColumn(
            "unpacked",
            F.replace(
                _sanitize_path(F.col("file_path")), F.lit(":"), F.lit(self._colon)
            ),
        )
        keyed_lines = lines.withColumn("unpacked", restored_path).drop("file_path")
        return join_lookup(keyed_lines, path_lookup, "unpacked").select(lines.columns)

    def deliver_logs(self) -> Iterator[None]:
        """Deliver log files in two batches in arbitrary order, so most hours have late-arriving files."""
        return self._deliver_files(self.snapshot.log_lines(), self.logs)

    def restore_texts(self) -> None:
        """Restore the text files under ``texts``."""
        self._unpack_lines(self.snapshot.text_lines(), self.texts)

    def deliver_texts(self) -> Iterator[None]:
        """Deliver text files in two batches. Each file is delivered in full, exactly once."""
        return self._deliver_files(self.snapshot.text_lines(), self.texts)

    def restore_lists(self) -> None:
        """Restore the category staging folder at ``lists``."""
        self._unpack_lines(
            self.snapshot.category_lists().toDF("file_path", "raw_line"), self.lists
        )

    def deliver_messages(self) -> Iterator[None]:
        """Append messages to the topic in two chronological batches, split at the approximate median ``receive_time``."""
        messages = self.snapshot.messages()
        receive_micros = F.unix_micros("receive_time")
        (median_micros,) = messages.agg(
            F.coalesce(F.percentile_approx(receive_micros, 0.5, 100), F.lit(0))
        ).first()
        for batch_filter in (
            receive_micros <= median_micros,
            receive_micros > median_micros,
        ):
            topic.append_messages(
                messages.filter(batch_filter).hint("rebalance"), self.topic
            )
            yield

    def restore_archive(self) -> ReviewArchive:
        """Restore the archive in compacted form. Reviews with no day folder go to the ``unfiled`` partition."""
        day = F.when(
            F.col("file_path").contains("/"), archive_day("file_path")
        ).otherwise("unfiled")
        archive = ReviewArchive(self.spark, self.archive)
        archive.add_days(
            self.snapshot.archived_reviews().withColumn("day", day), load="restored"
        )
        return archive

    def add_archive_files(self, reviews: DataFrame, file_name_col: Column) -> None:
        """Write reviews to files named by ``file_name_col`` in their day folders, preserving their column types."""

        def build_path(day: str, file_name: str) -> str:
            return (
                f"{day}/{file_name}"
                if re.fullmatch("[0-9]{8}", day)
                else f"day={day}/{file_name}"
            )

        output_df = reviews.select(
            *schemas.REVIEW.names,
            archive_day("file_path").alias("day"),
            file_name_col.alias("file"),
        )
        self._unpack(
            output_df,
            ["day", "file"],
            "parquet",
            self.archive,
            build_path,
            regroup=True,
        )

    def restore_archive_files(self) -> ReviewArchive:
        """Restore the archive without compaction, preserving its original small files."""
        window_file = F.nullif(
            F.regexp_extract("file_path", r"\A[^/]*/(reviews-\d{4}\.\d\d)\z", 1),
            F.lit(""),
        )
        self.add_archive_files(
            self.snapshot.archived_reviews(),
            F.coalesce(window_file, F.md5("file_path")),
        )
        return ReviewArchive(self.spark, self.archive)

    def new_database(self) -> str:
        """Create a catalog database located in this sandbox and return its name."""
        name = f"sandbox_{unique_name()}"
        self.spark.sql(
            f"CREATE DATABASE {name} LOCATION {{folder}}",
            folder=self._store.qualify(self.path(name)),
        )
        return name

    def restore_hourly_scores(self) -> None:
        """Restore the hourly score table at ``table``, including all rows written by previous runs."""
        tables.hourly_scores(self.spark, self.table).append(
            self.snapshot.hourly_scores()
        )
