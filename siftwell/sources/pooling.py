"""Merge the rows written by incremental updates into one current row per key."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class MergeSpec:
    """A SQL aggregate for each non-key column, and a predicate that selects which merged rows are visible.

    Expressions are SQL strings so they can be stored with a table and used in a view. Aggregates must be associative:
    merging partially merged rows must give the same result as merging all rows at once.
    """

    aggregates: dict[str, str] = field(default_factory=dict)
    live: str = "true"

    def _keys(self, columns: Sequence[str]) -> list[str]:
        return [name for name in columns if name not in self.aggregates]

    def pool(self, df: DataFrame) -> DataFrame:
        """Aggregate to one row per key."""
        agg_exprs = (
            F.expr(aggregate).alias(name) for name, aggregate in self.aggregates.items()
        )
        return df.groupBy(*self._keys(df.columns)).agg(*agg_exprs).select(*df.columns)

    def sql(self, columns: Sequence[str], source: str) -> str:
        """Return the SQL query equivalent to ``pool``."""
        select_list = ", ".join(
            f"{self.aggregates.get(name, name)} AS {name}" for name in columns
        )
        return f"SELECT {select_list} FROM {source} GROUP BY {', '.join(self._keys(columns))}"


def sums(*columns: str) -> dict[str, str]:
    return {name: f"sum({name})" for name in columns}


def count_and_mean(count_col: str, mean_col: str) -> dict[str, str]:
    """Return aggregates for the total count and the count-weighted mean. A single mean is preserved exactly."""
    return sums(count_col) | {
        mean_col: f"if(count({mean_col}) = 1, max({mean_col}), try_divide(sum({mean_col} * {count_col}), sum({count_col})))"
    }


def latest(version_col: str, *columns: str) -> dict[str, str]:
    """Return aggregates that keep each key's row with the highest ``version_col``, which must increase on every change."""
    return {name: f"max_by({name}, {version_col})" for name in (version_col, *columns)}
