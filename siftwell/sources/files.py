"""Utilities for listing, moving and deleting files on any Hadoop-compatible file system."""

import atexit
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftwell.session import get_checkpoint_dir, temporary_settings

# Log export file names contain colons, for which Hadoop's checksummed local file system cannot build a checksum
# file path. These options select RawLocalFileSystem instead. They have no effect on other file systems.
FILE_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Per-file overhead dominates when writing many small files, so stop AQE from coalescing the work into one task.
MANY_FILES_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}

# Maximum number of partitions a task writes concurrently before falling back to a sort-based write.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "200"}

# A row group is the smallest unit of a Parquet file that a task can read.
_SPOOLED_GROUP_BYTES = 16 * 2**20

# Jobs never delete pre-existing files. They pass the files they have made obsolete to a callback of this type.
RetireCallback = Callable[[list[str]], None]


def file_reader(spark: SparkSession) -> DataFrameReader:
    return spark.read.options(**FILE_OPTIONS)


def file_writer(frame: DataFrame) -> DataFrameWriter:
    return frame.write.options(**FILE_OPTIONS)


def write_partitions(
    frame: DataFrame,
    root: str,
    columns: Sequence[str],
    file_format: str = "parquet",
    replace: bool = True,
    spread_by: str | None = None,
    **options: str,
) -> None:
    """Write Hive-style partitions, rebalancing so that small ones get one file and large ones are split across tasks.

    Uses dynamic partition overwrite, so reruns are idempotent and other partitions are untouched. If ``root`` is
    known to be new, ``replace=False`` appends to avoid that overhead. ``spread_by`` names a salt column that
    distributes a partition's rows across tasks and is not written. ``options`` are passed to the file format.
    """
    salt_columns = [spread_by] if spread_by else []
    writer = file_writer(
        frame.hint("rebalance", *columns, *salt_columns).drop(*salt_columns)
    ).partitionBy(*columns)
    mode = "overwrite" if replace else "append"
    with temporary_settings(frame.sparkSession, MANY_FILES_SETTINGS):
        writer.save(
            root, file_format, mode, partitionOverwriteMode="dynamic", **options
        )


def needs_repartition(frame: DataFrame, column: str) -> bool:
    """Return whether to shuffle before a write partitioned by ``column``. Only that column is scanned.

    A shuffle is needed if most cores would be idle, or if values span so many tasks that too many files would result.
    """
    if (
        2 * frame.rdd.getNumPartitions()
        <= frame.sparkSession.sparkContext.defaultParallelism
    ):
        return True
    value_task_pairs = frame.select(
        F.col(column).alias("value"), F.spark_partition_id().alias("task")
    ).distinct()
    num_files, num_values, num_tasks = value_task_pairs.agg(
        F.count("*"), F.count_distinct("value"), F.count_distinct("task")
    ).first()
    return num_files > 2 * (num_values + num_tasks)


def write_partitions_unshuffled(
    frame: DataFrame, root: str, columns: Sequence[str], file_format: str
) -> None:
    """Append rows to Hive-style partitions without a shuffle, writing one file per task and partition."""
    with temporary_settings(frame.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        file_writer(frame).partitionBy(*columns).save(root, file_format, "append")


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(0)
        .limit(0)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
    )


def read_parquet(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Recursively read Parquet files from ``paths``. Return an empty DataFrame if there are no paths."""
    if not paths:
        return empty_frame(spark, schema)
    # Cap listing parallelism; Spark would otherwise launch one listing task per path.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with temporary_settings(spark, listing_settings):
        return (
            file_reader(spark)
            .schema(schema)
            .parquet(*map(glob_escape, paths), recursiveFileLookup=True)
        )


def read_partitioned(
    spark: SparkSession, root: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read Hive-style partitions, returning no rows if none exist yet. ``schema`` includes the partition columns."""
    if not any("=" in name for name in FileStore(spark, root).folders(root)):
        return empty_frame(spark, schema)
    return (
        file_reader(spark)
        .schema(schema)
        .load(glob_escape(root), file_format)
        .select(*schema.names)
    )


def glob_escape(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark treats every input path as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def unique_name() -> str:
    return uuid.uuid4().hex[:16]


class FileStore:
    """A wrapper around the Hadoop FileSystem for ``location``.

    It tracks the files and folders it creates and refuses to delete any others, so a bad argument or an
    unexpected name in the data cannot cause a job to delete pre-existing files.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        for key, value in FILE_OPTIONS.items():
            self._settings.set(key, value)
        self._path = self._hadoop_class("Path")
        self._system = self._path(location).getFileSystem(self._settings)
        self._made: set[str] = set()

    def _hadoop_class(self, name: str) -> JavaObject:
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{name}")

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def require(self, folder: str) -> None:
        """Raise FileNotFoundError for a missing input, which more likely means a mistyped path than no data."""
        if not self.exists(folder):
            raise FileNotFoundError(f"{folder} does not exist")

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def _children(self, folder: str, is_directory: bool) -> list[str]:
        if not self.exists(folder):
            return []
        statuses = self._system.listStatus(self._path(folder))
        return sorted(
            status.getPath().getName()
            for status in statuses
            if status.isDirectory() == is_directory
        )

    def files(self, folder: str) -> list[str]:
        """List data file names directly under a folder. Like Spark, skip names starting with ``_`` or ``.``."""
        return [
            name
            for name in self._children(folder, False)
            if not name.startswith(("_", "."))
        ]

    def folders(self, folder: str) -> list[str]:
        """List the names of a folder's immediate subfolders."""
        return self._children(folder, True)

    def glob(self, pattern: str) -> list[str]:
        """Return the fully qualified paths that match a glob pattern."""
        return sorted(
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or []
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the base name of the last match in sort order, avoiding slow Py4J calls for the other matches."""
        statuses = self._system.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Raise FileExistsError if it already exists."""
        temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{unique_name()}")
        stream = self._system.create(self._path(temp_path), False)
        self._made.add(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self.move(temp_path, path)
        except OSError:
            self.remove([temp_path])
            raise

    def ensure_folder(self, folder: str) -> None:
        self._system.mkdirs(self._path(folder))

    def new_folder(self, parent: str, prefix: str = "") -> str:
        """Create a uniquely named folder. This store owns it and may delete it or any of its contents."""
        folder = f"{parent.rstrip('/')}/{prefix}{unique_name()}"
        self.ensure_folder(folder)
        self._made.add(folder)
        return folder

    def temporary_folder(self, parent: str, prefix: str = "") -> str:
        """Like ``new_folder``, but delete the folder at process exit."""
        folder = self.new_folder(parent, prefix)

        def remove_if_still_connected() -> None:
            with suppress(Py4JError, ConnectionError):
                self.remove([folder])

        atexit.register(remove_if_still_connected)
        return folder

    @contextmanager
    def draft_folder(self, parent: str) -> Iterator[str]:
        """Yield a temporary output path that is hidden from readers of ``parent`` and deleted when the block exits."""
        folder = self.new_folder(parent, "_draft-")
        try:
            yield f"{folder}/files"
        finally:
            self.remove([folder])

    def owns(self, path: str) -> bool:
        """Return whether this store created the path or one of its ancestors."""
        segments = path.split("/")
        return any(
            "/".join(segments[:depth]) in self._made and ".." not in segments[depth:]
            for depth in range(1, len(segments) + 1)
        )

    def _require_own(self, path: str) -> None:
        if not self.owns(path):
            raise PermissionError(f"{path} was not made by this run")

    def move(self, source: str, target: str) -> None:
        """Move a file or folder owned by this store to ``target``, which must not exist."""
        self._require_own(source)
        self.put_in_place(source, target)
        self._made.discard(source)
        self._made.add(target)

    def put_in_place(self, source: str, target: str) -> None:
        """Like ``move``, but without checking or taking ownership, for files that an interrupted run may have left."""
        target_path = self._path(target)
        if self._system.exists(target_path):
            raise FileExistsError(target)
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a small file into a folder owned by this store."""
        self._require_own(target)
        copy_args = self._system, self._path(source), self._system, self._path(target)
        self._hadoop_class("FileUtil").copy(*copy_args, False, self._settings)

    def replace(self, source: str, target: str) -> None:
        """Rename a file owned by this store to ``target``, overwriting any existing file.

        This is atomic on HDFS. Elsewhere ``target`` is briefly missing, and stays missing if the job stops mid-rename.
        """
        self._require_own(source)
        rename_enum = self._hadoop_class("Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context = self._hadoop_class("FileContext").getFileContext(
            self._system.getUri(), self._settings
        )
        file_context.rename(self._path(source), self._path(target), options)

    def remove(self, paths: Iterable[str]) -> None:
        """Delete files or folders owned by this store. Raise PermissionError for any other path."""
        for path in paths:
            self._require_own(path)
            self._system.delete(self._path(path), True)
            self._made.discard(path)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a scratch folder that is accessible to all executors and deleted at process exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    return FileStore(spark, checkpoint_dir).temporary_folder(checkpoint_dir, prefix)


@contextmanager
def spooled(
    frame: DataFrame, group_bytes: int = _SPOOLED_GROUP_BYTES
) -> Iterator[DataFrame]:
    """Materialize a DataFrame as compressed Parquet in the checkpoint directory for the duration of a ``with`` block.

    Caching stores each task's output as one block, which for compressed input is many times the input split size.
    These files are re-split by size on read, so task input size is independent of the upstream partitioning.
    """
    spark = frame.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    with FileStore(spark, checkpoint_dir).draft_folder(checkpoint_dir) as temp_dir:
        file_writer(frame).option("parquet.block.size", group_bytes).parquet(
            temp_dir, compression="zstd"
        )
        yield read_parquet(spark, [temp_dir], frame.schema)
