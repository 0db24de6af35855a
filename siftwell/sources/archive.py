"""The review archive: Parquet files partitioned by day.

Reads support two layouts, so an existing archive can be appended to without migration:

    root/YYYYMMDD/reviews-HHMM.NN
    root/day=YYYYMMDD/slot=HHMM/load=<name>/part-*.parquet

Writes use the second layout. A load is a single write, such as a micro-batch, and rerunning it overwrites its output.
In the first layout, column types may differ from file to file.

Compaction adds a *rewrite*: a load with a ``_replaces`` manifest listing the files it supersedes. Creating the
manifest commits the rewrite, atomically switching readers to the new files without deleting the old ones.
"""

import json
import posixpath
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftwell import schemas
from siftwell.functions.paths import decoded_path
from siftwell.functions.times import MINUTE, clock_label, day_label, period_start
from siftwell.operators.archive import ARCHIVE_WINDOW_SECONDS
from siftwell.sources.files import (
    FileStore,
    file_reader,
    file_writer,
    glob_escape,
    read_parquet,
    unique_name,
    write_partitions,
)
from siftwell.sources.stored_types import cast_to_declared_type, group_files_by_schema

DEFAULT_SHARDS = 4

_PARTITION_COLUMNS = ["day", "slot", "load"]
_WHOLE_DAY_SLOT = "all"
_REWRITE_PREFIX = "load=rewrite-"
_REPLACES = "_replaces"
_SLOT_PATTERN = r"(?:\Aslot=|/reviews-)(\d+)(?:/load=|\.[^/]+\z)"

# Matches partition folders written by this module, whose files are known to have the declared schema.
_PARTITION_FOLDER_PATTERN = re.compile(r"day=\d{8}(/|\Z)|day=[^/]*/slot=")

_DATE_FOLDER_PATTERN = re.compile(r"(day=)?[0-9]{8}(/|\Z)")

# Spark's folder name placeholder for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class RowCountMismatchError(RuntimeError):
    """Raised when a rewritten day's row count differs from that of the files it would replace."""


@dataclass(frozen=True)
class DayFiles:
    """The live and replaced files for one day, as paths relative to the archive root."""

    live: list[str]
    replaced: list[str]

    def is_compact(self) -> bool:
        """Return whether the day has at most one live file, or all its live files belong to one rewrite."""
        folders = {posixpath.dirname(path) for path in self.live}
        return len(self.live) <= 1 or (
            len(folders) == 1 and _REWRITE_PREFIX in self.live[0]
        )


def _replacement_key(path: str) -> str:
    """Return a file's manifest key: its path, or its folder for a streaming load, since replays change file names."""
    is_streaming_load = "/load=" in path and f"/slot={_WHOLE_DAY_SLOT}/" not in path
    return posixpath.dirname(path) if is_streaming_load else path


def _parse_folder_day(folder_name: str) -> str:
    if not folder_name.startswith("day="):
        return folder_name
    day = unquote(folder_name.removeprefix("day="))
    return "" if day == _HIVE_DEFAULT_PARTITION else day


def _parse_uri_day(folder: Column, paths: Sequence[str]) -> Column:
    """Parse the day from a URI-encoded folder name. This is the column equivalent of ``_parse_folder_day``.

    The expression is evaluated per row, so decoding is skipped when all ``paths`` start with a date-named folder.
    """
    if all(map(_DATE_FOLDER_PATTERN.match, paths)):
        return F.substring_index(folder, "=", -1)
    folder = decoded_path(folder)
    return (
        F.when(folder == f"day={_HIVE_DEFAULT_PARTITION}", "")
        .when(folder.startswith("day="), decoded_path(F.substr(folder, F.lit(5))))
        .otherwise(folder)
    )


class ReviewArchive:
    """Reads and writes the review archive under a root path. Days are formatted as YYYYMMDD."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._store = FileStore(spark, root)
        self.root = root.rstrip("/")
        self._qualified_root = self._store.qualify(root).rstrip("/")

    def _folders(self, days: Sequence[str] | None) -> dict[str, list[str]]:
        self._store.require(self.root)
        folders_by_day: dict[str, list[str]] = {}
        for name in self._store.folders(self.root):
            if not name.startswith(("_", ".")):
                folders_by_day.setdefault(_parse_folder_day(name), []).append(name)
        return (
            folders_by_day
            if days is None
            else {day: folders_by_day[day] for day in days if day in folders_by_day}
        )

    def days(self) -> list[str]:
        """Return the days that have a folder, in sorted order."""
        return sorted(self._folders(None))

    def _rewrites(self, folders: Sequence[str]) -> list[str]:
        slots = [f"{folder}/slot={_WHOLE_DAY_SLOT}" for folder in folders]
        loads = [
            (slot, name)
            for slot in slots
            for name in self._store.folders(f"{self.root}/{slot}")
        ]
        return [
            f"{slot}/{name}" for slot, name in loads if name.startswith(_REWRITE_PREFIX)
        ]

    def _finished_rewrites(self, folders: Sequence[str]) -> dict[str, list[str]]:
        """Map each committed rewrite to the paths it replaces."""
        manifests = {
            rewrite: f"{self.root}/{rewrite}/{_REPLACES}"
            for rewrite in self._rewrites(folders)
        }
        committed = {
            rewrite: manifest
            for rewrite, manifest in manifests.items()
            if self._store.exists(manifest)
        }
        return {
            rewrite: json.loads(self._store.read_text(manifest))
            for rewrite, manifest in committed.items()
        }

    def _day_files(self, folders: Sequence[str]) -> DayFiles:
        committed = self._finished_rewrites(folders)
        replaced_keys = set().union(*committed.values())
        all_paths = sorted(map(self._relative, self._scan(folders).inputFiles()))
        visible = [
            path
            for path in all_paths
            if _REWRITE_PREFIX not in path or posixpath.dirname(path) in committed
        ]
        live = [path for path in visible if _replacement_key(path) not in replaced_keys]
        return DayFiles(live, sorted(set(visible) - set(live)))

    def files(self, days: Sequence[str] | None = None) -> dict[str, DayFiles]:
        """List the files for the given days (all by default), omitting days with no live files."""
        files_by_day = {
            day: self._day_files(folders)
            for day, folders in self._folders(days).items()
        }
        return {
            day: day_files for day, day_files in files_by_day.items() if day_files.live
        }

    def _sources(self, days: Sequence[str] | None) -> dict[str, list[str]]:
        """Return the input paths for each day: its live files if it has any rewrites, otherwise its folders."""
        return {
            day: self._day_files(folders).live if self._rewrites(folders) else folders
            for day, folders in self._folders(days).items()
        }

    def _relative(self, uri: str) -> str:
        """Convert a file URI to a path relative to the root, regardless of how many slashes follow ``scheme:``."""
        paths = (unquote(uri), self._qualified_root)
        return posixpath.relpath(
            *("/" + path.partition(":")[2].lstrip("/") for path in paths)
        )

    def _scan(
        self, paths: Sequence[str], schema: StructType = schemas.REVIEW
    ) -> DataFrame:
        """Read files that share a schema, adding each row's source file ``uri`` and day ``folder``."""
        df = read_parquet(
            self._spark, [f"{self.root}/{path}" for path in paths], schema
        )
        uri = F.col("_metadata.file_path") if paths else F.lit(None).cast("string")
        folder = F.substring_index(
            F.substring_index(uri, "/", self._qualified_root.count("/") + 2), "/", -1
        )
        return df.select("*", uri.alias("uri"), folder.alias("folder"))

    def read_paths(self, paths: Sequence[str], exact: bool = False) -> DataFrame:
        """Read reviews from the given files and folders, adding ``day``, ``slot`` and each file's ``stored_types``.

        Uses one scan per distinct file schema, regardless of the number of days. A value that does not fit its declared
        type becomes null, or fails the job if ``exact`` is set.
        """
        native_paths, external_paths = (
            [
                path
                for path in paths
                if bool(_PARTITION_FOLDER_PATTERN.match(path)) is is_native
            ]
            for is_native in (True, False)
        )
        schema_groups = [(schemas.REVIEW, native_paths)]
        for file_schema, uris in group_files_by_schema(
            self._spark,
            external_paths and self._scan(external_paths).inputFiles(),
            schemas.REVIEW,
        ):
            schema_groups.append((file_schema, [self._relative(uri) for uri in uris]))
        if all(file_schema == schemas.REVIEW for file_schema, _ in schema_groups):
            schema_groups = [(schemas.REVIEW, list(paths))]
        slot = F.regexp_extract(F.substring_index("uri", "/", -3), _SLOT_PATTERN, 1)
        scans = (
            self._scan(group_paths, file_schema).select(
                *(
                    cast_to_declared_type(field, file_schema, exact)
                    for field in schemas.REVIEW
                ),
                _parse_uri_day(F.col("folder"), group_paths).alias("day"),
                F.nullif(slot, F.lit("")).alias("slot"),
                F.lit(file_schema.simpleString()).alias("stored_types"),
            )
            for file_schema, group_paths in schema_groups
        )
        return reduce(DataFrame.unionByName, scans)

    def read_by_window(self, days: Sequence[str] | None = None) -> DataFrame:
        """Like ``read_by_day``, but include each review's window ``slot``, which is null after compaction."""
        return self.read_paths(
            [path for paths in self._sources(days).values() for path in paths]
        ).drop("stored_types")

    def read_by_day(self, days: Sequence[str] | None = None) -> DataFrame:
        """Like ``read``, but include each review's ``day``."""
        return self.read_by_window(days).drop("slot")

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the reviews for the given days (all by default) without listing the files of other days."""
        return self.read_by_window(days).drop("day", "slot")

    def add_windows(
        self,
        reviews: DataFrame,
        load: str,
        seconds: int = ARCHIVE_WINDOW_SECONDS,
        shards: int = DEFAULT_SHARDS,
    ) -> None:
        """Write reviews partitioned by ``publish_time`` window.

        Each window is hashed into ``shards`` files. Spark splits a shard that is too large for one task, and small
        shards that land in the same task share a file.
        """
        window_start = period_start("publish_time", seconds)
        output_df = reviews.select(
            *schemas.REVIEW.names,
            day_label(window_start).alias("day"),
            clock_label(window_start, with_seconds=seconds % MINUTE != 0).alias("slot"),
            F.lit(load).alias("load"),
            F.pmod(F.xxhash64(*schemas.REVIEW.names), F.lit(shards)).alias("shard"),
        )
        write_partitions(output_df, self.root, _PARTITION_COLUMNS, spread_by="shard")

    def add_days(self, reviews: DataFrame, load: str) -> None:
        """Write reviews partitioned by ``day`` rather than by window, with files sized for efficient scans."""
        output_df = reviews.select(
            *schemas.REVIEW.names,
            "day",
            F.lit(_WHOLE_DAY_SLOT).alias("slot"),
            F.lit(load).alias("load"),
        )
        write_partitions(output_df, self.root, _PARTITION_COLUMNS)

    def rewrite(
        self,
        reviews: DataFrame,
        files_by_day: Mapping[str, DayFiles],
        expected_counts: Mapping[str, int],
        only_if_fewer: bool = False,
    ) -> None:
        """Replace the files in ``files_by_day`` with ``reviews`` after validating each day's row count.

        Files added after ``files_by_day`` was listed are unaffected, so a stream may keep writing on file systems
        with atomic directory renames. On an object store, only rewrite days that the stream has finished writing.
        """
        with self._store.draft_folder(self.root) as temp_dir:
            clustered_df = reviews.select(*schemas.REVIEW.names, "day").hint(
                "rebalance", "day"
            )
            file_writer(
                clustered_df.sortWithinPartitions("day", "post_time")
            ).partitionBy("day").parquet(temp_dir)
            written_df = (
                file_reader(self._spark)
                .schema("processing_time bigint, day string")
                .parquet(glob_escape(temp_dir))
            )
            actual_counts = {
                day or "": count
                for day, count in written_df.groupBy("day").count().collect()
            }
            for day in files_by_day.keys() | actual_counts.keys():
                if actual_counts.get(day, 0) != expected_counts.get(day, 0):
                    raise RowCountMismatchError(
                        f"day {day}: wrote {actual_counts.get(day, 0)} of {expected_counts.get(day, 0)} rows"
                    )
            for folder in self._store.folders(temp_dir):
                old_files = files_by_day[_parse_folder_day(folder)]
                if only_if_fewer and len(
                    self._store.files(f"{temp_dir}/{folder}")
                ) >= len(old_files.live):
                    continue
                target = f"{self.root}/{folder}/slot={_WHOLE_DAY_SLOT}/{_REWRITE_PREFIX}{unique_name()}"
                replaced_keys = set(map(_replacement_key, old_files.live)).union(
                    *self._finished_rewrites([folder]).values()
                )
                self._store.move(f"{temp_dir}/{folder}", target)
                self._store.write_text(
                    f"{target}/{_REPLACES}", json.dumps(sorted(replaced_keys))
                )
