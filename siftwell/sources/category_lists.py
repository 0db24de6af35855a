"""Read and write the category registry and staged category lists, stored as plain text in the staging folder.

A list is the union of all files whose names start with its prefix, so it may have any number of shards.
"""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell import schemas
from siftwell.functions.text import listed_names
from siftwell.sources.files import (
    FileStore,
    empty_frame,
    file_writer,
    glob_escape,
    unique_name,
)
from siftwell.sources.text import TEXT_OPTIONS, from_stored_line, to_stored_line

REGISTRY_PREFIX = "categories-all.txt"


def explode_lists(lists_df: DataFrame) -> DataFrame:
    """Explode ``list_text`` into one ``category`` row per name, keeping ``object_name``."""
    return lists_df.select(
        "object_name", F.explode(listed_names("list_text")).alias("category")
    )


class CategoryLists:
    """Reads and writes the category lists stored directly under a folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.folder = folder.rstrip("/")
        self.store = FileStore(spark, folder)

    def files(self, prefix: str) -> list[str]:
        """List the paths of files whose names start with ``prefix``."""
        folder, name_prefix = posixpath.split(f"{self.folder}/{prefix}")
        return [
            f"{folder}/{name}"
            for name in self.store.files(folder)
            if name.startswith(name_prefix)
        ]

    def read(self, paths: Sequence[str]) -> DataFrame:
        """Read category names from ``paths``, keeping duplicates. Return an empty DataFrame if there are no paths."""
        if not paths:
            return explode_lists(empty_frame(self._spark, schemas.CATEGORY_LIST))
        raw_df = self._spark.read.options(**TEXT_OPTIONS).text(
            [glob_escape(path) for path in paths]
        )
        lines = raw_df.select("_metadata.file_name", from_stored_line(F.col("value")))
        return explode_lists(lines.toDF(*schemas.CATEGORY_LIST.names))

    def write(self, categories: DataFrame, prefix: str, shards: int = 1) -> list[str]:
        """Write a new list, one name per line, and return its paths."""
        with self.store.draft_folder(self.folder) as temp_dir:
            return self._publish(
                self._write_shards(categories, temp_dir, shards), prefix
            )

    def replace(self, categories: DataFrame, prefix: str, shards: int = 1) -> None:
        """Overwrite the list in the file named ``prefix``. ``categories`` must be a superset of the existing names.

        Additional shards are named ``prefix-00001`` and so on. During the swap, a full copy of the new list is kept
        under other file names with the same prefix, so an interruption at any point causes no data loss.
        """
        with self.store.draft_folder(self.folder) as temp_dir:
            files = self._write_shards(categories, temp_dir, shards)
            for file in files:
                self.store.copy(file, f"{file}.copy")
            backup_paths = self._publish([f"{file}.copy" for file in files], prefix)
            for index, file in enumerate(files):
                self.store.replace(
                    file, f"{self.folder}/{prefix}" + (f"-{index:05d}" if index else "")
                )
            self.store.remove(backup_paths)

    def _publish(self, files: Sequence[str], prefix: str) -> list[str]:
        """Move files into the folder under unique names starting with ``prefix``, and return the new paths."""
        base_path = f"{self.folder}/{prefix}-{unique_name()}"
        paths = [f"{base_path}-{index:05d}" for index in range(len(files))]
        for file, path in zip(files, paths):
            self.store.move(file, path)
        return paths

    def _write_shards(
        self, categories: DataFrame, temp_dir: str, shards: int
    ) -> list[str]:
        sharded_df = categories.select("category").repartition(shards, "category")
        file_writer(
            sharded_df.sortWithinPartitions("category").select(
                to_stored_line(F.col("category"))
            )
        ).text(temp_dir)
        return [f"{temp_dir}/{name}" for name in self.store.files(temp_dir)]
