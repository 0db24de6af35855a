"""General helpers for column expressions."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but each expression is evaluated exactly once per row.

    The optimizer inlines an expression into every filter that references its column, which for JSON
    parsing multiplies the cost of the job. A generator acts as an optimization barrier, so the values are
    passed through one that yields a single row.
    """
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return df.select(
        *(name for name in df.columns if name not in columns), F.inline(F.array(values))
    )


def is_finite(number: Column | str) -> Column:
    """Check whether a number is finite. Returns false for NaN and infinities, and null for null input."""
    return F.abs(number) < math.inf


def weighted_mean(mean_col: str, count_col: str) -> Column:
    """Compute the count-weighted mean of partial means. A single mean is returned unchanged."""
    pooled_mean = F.try_divide(
        F.sum(F.col(mean_col) * F.col(count_col)), F.sum(count_col)
    )
    return F.when(F.count(mean_col) == 1, F.max(mean_col)).otherwise(pooled_mean)
