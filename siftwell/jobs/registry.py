"""Jobs that maintain the text-file category registry.

Categories are never removed, so merging a list is idempotent. Staged files are retired only after their
categories are written to the registry, so an interrupted job is always safe to rerun. Run one job at a time.
The registry is a single file regardless of size, unless ``registry_shards`` is greater than 1.
"""

import logging
import posixpath
import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from siftwell.functions.paths import STAGED_LIST_PREFIX, staged_hour
from siftwell.hours import HourRange
from siftwell.jobs.bookkeeping import retire_files
from siftwell.jobs.discovery import discover
from siftwell.operators.logs import CATEGORY_LABEL
from siftwell.operators.registry import merge_categories, merge_staged_categories
from siftwell.session import materialize
from siftwell.sources.category_lists import REGISTRY_PREFIX, CategoryLists
from siftwell.sources.files import RetireCallback

log = logging.getLogger(__name__)

_STAGED_HOUR_FORMAT = "%Y-%m-%d-%H"


def _write_registry(
    lists: CategoryLists, merged_df: DataFrame, prefix: str, num_shards: int
) -> DataFrame:
    """Write the registry, then read it back and join on the remaining columns of ``merged_df``."""
    # Materialize first, because the result is derived from the file it is about to overwrite.
    merged_df = materialize(merged_df)
    lists.replace(merged_df, prefix, num_shards)
    log.info("Updated the registry %s/%s", lists.folder, prefix)
    return (
        lists.read(lists.files(prefix))
        .select("category")
        .distinct()
        .join(merged_df, "category", "left")
    )


def register(
    lists: CategoryLists,
    categories: DataFrame,
    registry_prefix: str = REGISTRY_PREFIX,
    registry_shards: int = 1,
) -> DataFrame:
    """Add categories and return the full registry with an ``is_new`` flag, readable until the next update."""
    merged_df = merge_categories(lists.read(lists.files(registry_prefix)), categories)
    return _write_registry(lists, merged_df, registry_prefix, registry_shards)


def merge_staged(
    spark: SparkSession,
    folder: str,
    staged_prefix: str,
    registry_prefix: str = REGISTRY_PREFIX,
    retire: RetireCallback | None = None,
    registry_shards: int = 1,
) -> DataFrame:
    """Merge one staged list into the registry, pass its files to ``retire``, and return the updated registry."""
    if staged_prefix.startswith(registry_prefix) or registry_prefix.startswith(
        staged_prefix
    ):
        raise ValueError(
            f"the prefixes {staged_prefix!r} and {registry_prefix!r} can select the same files"
        )
    lists = CategoryLists(spark, folder)
    staged_files = lists.files(staged_prefix)
    registry = register(
        lists,
        lists.read(staged_files).select("category"),
        registry_prefix,
        registry_shards,
    )
    retire_files(staged_files, retire)
    return registry


def _is_hourly_list(path: str) -> bool:
    match = re.match(STAGED_LIST_PREFIX, posixpath.basename(path))
    try:
        return bool(match and datetime.strptime(match[1], _STAGED_HOUR_FORMAT))
    except ValueError:
        return False


def merge_all_staged(
    spark: SparkSession,
    folder: str,
    registry_prefix: str = REGISTRY_PREFIX,
    retire: RetireCallback | None = None,
    registry_shards: int = 1,
) -> DataFrame:
    """Merge all hourly lists still staged from earlier runs, then pass their files to ``retire``.

    Returns the updated registry, with the number of times each category was staged and its earliest staged hour.
    """
    lists = CategoryLists(spark, folder)
    registry_files = lists.files(registry_prefix)
    staged_files = [
        path
        for path in lists.files("")
        if _is_hourly_list(path) and path not in registry_files
    ]
    staged_df = lists.read(staged_files).select(
        "category", staged_hour("object_name").alias("staged_hour")
    )
    registry = _write_registry(
        lists,
        merge_staged_categories(lists.read(registry_files), staged_df),
        registry_prefix,
        registry_shards,
    )
    retire_files(staged_files, retire)
    return registry
