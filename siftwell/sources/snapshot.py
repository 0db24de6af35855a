"""Read a snapshot of the system's inputs, stored in one folder as ``<name>.parquet`` tables."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftwell import schemas
from siftwell.operators.logs import with_file_hour
from siftwell.sources.category_lists import REGISTRY_PREFIX, explode_lists

# Subfolder of the captured logs that contains the hourly export.
LOG_EXPORT = "stdout"


class Snapshot:
    """Reads each snapshot table with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._folder}/{name}.parquet")

    def log_lines(self) -> DataFrame:
        """Return all captured log lines."""
        return self._table("log_lines", schemas.NUMBERED_LINE)

    def exported_lines(self) -> DataFrame:
        """Return the hourly export's lines with ``file_hour``, excluding files that do not match its path layout."""
        in_export = F.col("file_path").rlike(rf"\A{LOG_EXPORT}(?:/[^/]+){{4}}\.json\z")
        return with_file_hour(self.log_lines().filter(in_export))

    def category_lists(self) -> DataFrame:
        """Return one row per file in the staging folder."""
        return self._table("category_lists", schemas.CATEGORY_LIST)

    def registry(self) -> DataFrame:
        """Return the registered categories, including duplicates."""
        in_registry = F.col("object_name").rlike(
            rf"\A{re.escape(REGISTRY_PREFIX)}[^/]*\z"
        )
        return explode_lists(self.category_lists().filter(in_registry)).select(
            "category"
        )

    def messages(self) -> DataFrame:
        """Return the messages delivered from the review topic."""
        return self._table("review_messages", schemas.MESSAGE)

    def archived_reviews(self) -> DataFrame:
        """Return the archived reviews, each with its file path relative to the archive root."""
        return self._table("review_archive", schemas.ARCHIVED_REVIEW)

    def windowed_reviews(self) -> DataFrame:
        """Return archived reviews from ``YYYYMMDD/reviews-HHMM.NN`` files, parsing ``day`` and ``slot`` from the path."""
        in_window_file = F.col("file_path").rlike(r"\A\d{8}/reviews-\d{4}\.\d\d\z")
        partition_columns = {
            "day": F.substring("file_path", 1, 8),
            "slot": F.substring("file_path", 18, 4),
        }
        return (
            self.archived_reviews()
            .filter(in_window_file)
            .withColumns(partition_columns)
        )

    def hourly_scores(self) -> DataFrame:
        """Return the hourly scores written by previous runs."""
        return self._table("score_history", schemas.SCORE_HISTORY).withColumnRenamed(
            "hour_start", "date"
        )

    def text_lines(self) -> DataFrame:
        """Return the lines of the text files."""
        return self._table("text_lines", schemas.NUMBERED_LINE)

    def documents(self) -> DataFrame:
        """Return full-text documents with their language."""
        return self._table("documents", schemas.DOCUMENT)
