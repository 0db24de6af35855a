"""Job that discovers the service categories in a set of logs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siftwell.operators.logs import (
    CATEGORIZED,
    CATEGORY_LABEL,
    PARSE_ERROR,
    UNCATEGORIZED,
    classify,
)
from siftwell.session import cached, materialize
from siftwell.sources.rejects import write_rejected_lines
from siftwell.sources.text import (
    from_single_line,
    read_lines,
    to_single_line,
    write_lines,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DiscoveryResult:
    """Distinct log categories, with counts of uncategorized lines and parse errors."""

    categories: DataFrame
    uncategorized: int
    parse_errors: int


def _summarize_categories(classified_df: DataFrame) -> DiscoveryResult:
    category_counts = materialize(classified_df.groupBy("status", "category").count())
    status_counts = dict(
        category_counts.groupBy("status").agg(F.sum("count")).collect()
    )
    categories = category_counts.filter(F.col("status") == CATEGORIZED).select(
        "category"
    )
    result = DiscoveryResult(
        categories,
        status_counts.get(UNCATEGORIZED, 0),
        status_counts.get(PARSE_ERROR, 0),
    )
    log.info("Uncategorized logs: %d", result.uncategorized)
    log.info("Parse errors: %d", result.parse_errors)
    return result


def discover(lines: DataFrame, label: str = CATEGORY_LABEL) -> DiscoveryResult:
    """Compute the distinct categories and exact uncategorized and parse error counts in a single pass."""
    return _summarize_categories(classify(lines, label=label))


def list_categories(
    spark: SparkSession,
    pattern: str | DataFrame,
    output: str,
    label: str = CATEGORY_LABEL,
    rejects: str | None = None,
) -> DiscoveryResult:
    """Write the categories of the matching log files as text, one per line, to the new folder ``output``.

    If a ``rejects`` folder is given, parse errors are written there with their source file and reason.
    When called from Python, ``pattern`` may also be a materialized DataFrame of classified lines.
    """
    lines = (
        pattern
        if isinstance(pattern, DataFrame)
        else classify(read_lines(spark, pattern), label=label)
    )
    if rejects:
        is_parse_error = F.col("status") == PARSE_ERROR
        reject_col = F.when(
            is_parse_error, F.struct("file_path", "reason", "raw_line")
        ).alias("reject")
        with cached(lines.select("status", "category", reject_col)) as classified_df:
            result = _summarize_categories(classified_df)
            write_rejected_lines(
                classified_df.filter(is_parse_error).select("reject.*"),
                rejects,
                "discover",
            )
    else:
        result = _summarize_categories(lines)
    write_lines(
        result.categories.select(to_single_line(F.col("category")).alias("raw_line")),
        output,
    )
    return result


def read_categories(spark: SparkSession, output: str) -> DataFrame:
    """Read the categories written by ``list_categories``."""
    return read_lines(spark, output).select(
        from_single_line(F.col("raw_line")).alias("category")
    )
