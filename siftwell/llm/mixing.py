"""Resample a corpus to target domain weights using probabilistic domain assignments.

A classifier gives each document ``d`` of ``t[d]`` tokens a posterior ``p[d][k]`` for each domain ``k``. With sampling
rates ``r[d]``, a domain's expected token count is ``E[k] = sum(r[d] * t[d] * p[d][k])``. The rates minimise
``sum((E[k] - target[k]) ** 2 / available[k])``, where ``available[k]`` is the domain's token count at rate 1.
"""

from collections.abc import Mapping, Sequence
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.llm.classifier import ClassifierConfig, train_classifier
from siftwell.llm.frames import column, checkpoint_and_cleanup

# The rate expression grows with each step, so checkpoint periodically to truncate the query plan.
_STEPS_PER_CHECKPOINT = 10


def _expected_tokens(rates: DataFrame, n_domains: int) -> np.ndarray:
    tokens = F.col("rate") * F.col("n_tokens")
    totals = rates.agg(
        *(F.sum(tokens * F.col("posterior")[k]) for k in range(n_domains))
    ).first()
    return np.array([total or 0.0 for total in totals])


def fit_rates(
    predictions: DataFrame,
    weights: Sequence[float],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-4,
) -> DataFrame:
    """Add a sampling ``rate`` column between 0 and ``max_rate``, fitted by projected gradient descent.

    ``predictions`` must have ``n_tokens`` and ``posterior`` columns. ``weights`` has one relative weight per domain,
    normalized over the domains that have tokens; if no weight remains, every rate is 1. ``total_tokens`` is the target
    size of the mix. It defaults to the corpus size, reduced if ``max_rate`` prevents a domain from reaching its share.
    Infeasible targets are approximated as closely as possible.

    Each step scans all rows to compute one sum per domain, so the input should be cached or checkpointed.
    Iteration stops when no sum changes by more than ``tolerance`` times the total.
    """
    rates = predictions.withColumn("rate", F.lit(1.0))
    available = (
        _expected_tokens(rates, len(weights))
        if any(weights)
        else np.zeros(len(weights))
    )
    shares = np.where(available > 0, weights, 0.0)
    if not shares.any():
        return rates
    shares /= shares.sum()
    if total_tokens is None:
        total_tokens = min(
            available.sum(),
            max_rate * (available[shares > 0] / shares[shares > 0]).min(),
        )

    uniform_rate = float(min(max_rate, total_tokens / available.sum()))
    rates = predictions.withColumns(
        {"rate": F.lit(uniform_rate), "_ahead": F.lit(uniform_rate)}
    )
    expected = expected_lookahead = uniform_rate * available
    for step in count(1):
        # With errors divided by available tokens, the per-token gradient is 1-Lipschitz, so a step size of 1 is safe.
        residuals = (expected_lookahead - shares * total_tokens) / np.where(
            available > 0, available, 1
        )
        gradient = sum(
            F.col("posterior")[k] * value for k, value in enumerate(residuals.tolist())
        )
        projected = F.least(
            F.greatest(F.col("_ahead") - gradient, F.lit(0.0)), F.lit(max_rate)
        )
        # Nesterov momentum: evaluate the next gradient at the lookahead point.
        momentum = (step - 1) / (step + 2)
        rate = F.col("_projected")
        updates = {"rate": rate, "_ahead": rate + momentum * (rate - F.col("rate"))}
        rates = (
            rates.withColumn("_projected", projected)
            .withColumns(updates)
            .drop("_projected")
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            rates = checkpoint_and_cleanup(rates)
        prev_expected = expected
        expected = _expected_tokens(rates, len(weights))
        if (
            np.abs([expected - prev_expected, expected - expected_lookahead]).max()
            <= tolerance * total_tokens
        ):
            return rates.drop("_ahead")
        expected_lookahead = expected + momentum * (expected - prev_expected)


def plan_mix(
    documents: DataFrame,
    labels: DataFrame,
    domain: str,
    targets: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    seed: int = 0,
    settings: ClassifierConfig = ClassifierConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Compute how many times to sample each document to reach the per-domain token shares in ``targets``.

    The classifier is trained on the documents that have a ``domain`` in ``labels``. Tokens are counted as words.
    Domains missing from ``targets`` get zero weight; see ``fit_rates`` for details. Returns one row per document with
    its key, ``n_tokens``, ``posteriors`` by domain, most likely ``domain`` (ties broken by name), ``rate`` and
    ``copies``: the rate stochastically rounded using a hash of the key and ``seed``, so its expected value is the rate.

    Null text is treated as empty, and there is no length limit. Null labels are ignored; with no labels, every
    document is sampled once. Rows with duplicate or null keys are processed like any other, and empty input gives
    empty output. Other columns are ignored, regardless of their names.
    """
    if min([*targets.values(), total_tokens or 0]) < 0 or max_rate <= 0:
        raise ValueError(
            "targets and total_tokens must not be negative, and max_rate must be positive"
        )
    texts = documents.select(column(key).alias("doc_id"), column(text).alias("text"))
    domain_labels = labels.select(
        column(key).alias("doc_id"), column(domain).cast("string").alias("domain")
    )
    model = train_classifier(texts, domain_labels, "domain", settings=settings)
    predictions = checkpoint_and_cleanup(
        model.predict(texts).withColumnRenamed("n_words", "n_tokens")
    )
    rates = fit_rates(
        predictions,
        [targets.get(name, 0.0) for name in model.classes],
        total_tokens,
        float(max_rate),
    )

    domains = F.lit(model.classes).cast("array<string>")
    uniform_sample = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / 2**53
    return rates.select(
        F.col("doc_id").alias(key),
        "n_tokens",
        F.map_from_arrays(domains, "posterior").alias("posteriors"),
        F.get(
            domains,
            (F.array_position("posterior", F.array_max("posterior")) - 1).cast("int"),
        ).alias("domain"),
        "rate",
        F.floor(F.col("rate") + uniform_sample).cast("int").alias("copies"),
    )


def sample_mix(documents: DataFrame, plan: DataFrame, key: str = "doc_id") -> DataFrame:
    """Repeat each row of ``documents`` according to its ``copies`` in ``plan``.

    Rows with duplicate or null keys use the maximum ``copies`` planned for that key.
    """
    copy_counts = (
        plan.groupBy(column(key).alias("key"))
        .agg(F.max("copies").alias("copies"))
        .filter("copies > 0")
    )
    keyed_rows = documents.select(
        column(key).alias("own_key"), F.struct("*").alias("row")
    )
    sampled = keyed_rows.join(copy_counts, F.col("own_key").eqNullSafe(F.col("key")))
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )
