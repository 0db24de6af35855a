"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.session import materialize

MAX_BROADCAST_BYTES = 32 * 2**20


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per join key, typically an aggregate of ``df`` itself.

    Adaptive query execution (AQE) broadcasts ``lookup_df`` if it is small at runtime, and otherwise splits the
    skewed keys of ``df`` across tasks. It can split them only if both sides come directly from a shuffle,
    which an aggregate on the join key does not, so that side is rebalanced first.
    """
    return df.join(
        lookup_df.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize the small side of a join, and mark it for broadcast if its size is at most ``max_bytes``.

    AQE learns one side's size only once it is already shuffling the other, which is too late when the other
    is the whole log. A larger DataFrame uses a sort-merge join, with skewed keys split as in ``join_lookup``.
    """
    materialized = materialize(df)
    (size_bytes,) = materialized.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return (
        F.broadcast(materialized)
        if (size_bytes or 0) <= max_bytes
        else materialized.hint("merge")
    )
