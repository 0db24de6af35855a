"""Tests for the models, using Python reference implementations, exact reconstruction and held-out data."""

import json
import math
import random
from collections import Counter
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from siftwell.functions.shapes import PLACEHOLDER
from siftwell.models.anomalies import score_hours
from siftwell.models.classifier import predict_categories
from siftwell.models.clusters import INITIAL_CENTROIDS, cluster_urls
from siftwell.models.forecast import forecast_volume
from siftwell.models.templates import assign_templates
from siftwell.plans.logs import LINE_MESSAGES_SQL, mine_log_templates
from siftwell.plans.urls import (
    FLAT_FORECAST_SQL,
    SCORES_BY_URL_SQL,
    forecast_review_volume,
    url_rating_clusters,
)
from siftwell.sources.snapshot import Snapshot
from tests.support import (
    assert_rows,
    at,
    data_folder,
    log_line,
    millis,
    collect_rows,
    run_sql,
)

CUTOFF = at("2021-04-09T21")
EARLY = "2021-04-09T20:59:59.999999"
LATE = "2021-04-09T21:00:00"


def reference_k_means(url_scores, max_iterations):
    points = {
        url: (
            fmean(s <= 2 for s in scores),
            fmean(2 < s < 4 for s in scores),
            fmean(s >= 4 for s in scores),
        )
        for url, scores in url_scores.items()
        if len(scores) >= 5
    }
    centroids, labels = list(INITIAL_CENTROIDS), None
    for _ in range(max_iterations):
        sq_dists = {
            url: [math.dist(point, centroid) ** 2 for centroid in centroids]
            for url, point in points.items()
        }
        previous_labels = labels
        labels = {
            url: [d <= min(dists) + 1e-12 for d in dists].index(True)
            for url, dists in sq_dists.items()
        }
        for cluster in set(labels.values()):
            centroids[cluster] = tuple(
                map(
                    fmean,
                    zip(*(points[url] for url in points if labels[url] == cluster)),
                )
            )
        if labels == previous_labels:
            break
    return [
        (url, len(url_scores[url]), cluster + 1, *centroids[cluster])
        for url, cluster in labels.items()
    ]


@pytest.mark.parametrize(
    "choices, iterations", [([1, 2, 3, 4, 5], 100), ([1, 2, 3, 4, 5], 1), ([2, 4], 100)]
)
def test_clusters_match_reference_k_means(reviews, choices, iterations):
    rng = random.Random(10)
    url_weights = {f"u{i}": [rng.random() for _ in choices] for i in range(150)}
    url_scores = {
        url: rng.choices(choices, weights, k=rng.randint(3, 12))
        for url, weights in url_weights.items()
    }
    rows = [
        (url, float(score), 0) for url, scores in url_scores.items() for score in scores
    ] + [(None, 1.0, 0)] * 5
    assert_rows(
        cluster_urls(reviews(rows), max_iterations=iterations),
        reference_k_means(url_scores, iterations),
    )


def test_snapshot_clusters_match_reference_k_means(spark):
    data_dir = data_folder("sf0.1")
    assert_rows(
        url_rating_clusters(spark, data_dir),
        reference_k_means(dict(run_sql(data_dir, SCORES_BY_URL_SQL)[1]), 100),
    )


def test_forecast_captures_seasonality_ignores_spikes_and_avoids_leakage(reviews):
    def make_rows(url, day, hour, count):
        return [(url, 3.0, millis(f"2022-11-{day:02}T{hour:02}:30"))] * count

    history = [
        row
        for day in range(1, 7)
        for row in make_rows("a", day, 9, 30) + make_rows("b", day, 9, 10)
    ]
    history += make_rows("b", 3, 9, 500) + [(None, 3.0, millis("2022-11-03T09:30"))]
    df = forecast_volume(
        reviews(history + make_rows("a", 7, 9, 99) + make_rows("new", 7, 9, 5)),
        date(2022, 11, 7),
    )
    history_only_df = forecast_volume(reviews(history), date(2022, 11, 7))
    assert_rows(
        df.drop("actual_reviews"), collect_rows(history_only_df.drop("actual_reviews"))
    )
    assert df.count() == 48
    nonzero = {row.url: row for row in df.filter("forecast_reviews > 0").collect()}
    assert (nonzero["a"].actual_reviews, nonzero["b"].actual_reviews) == (99, 0)
    assert (
        nonzero["a"].forecast_reviews,
        nonzero["b"].forecast_reviews,
    ) == pytest.approx((30, 10), abs=1.5)


def test_forecast_outperforms_flat_baseline_on_held_out_day(spark):
    data_dir = data_folder("sf0.01")
    rows = forecast_review_volume(spark, data_dir).collect()
    _, [(baseline,)] = run_sql(data_dir, FLAT_FORECAST_SQL)
    for key in ("hour_start", "url"):
        forecast_error = Counter()
        baseline_error = Counter()
        for row in rows:
            forecast_error[row[key]] += row.forecast_reviews - row.actual_reviews
            baseline_error[row[key]] += baseline - row.actual_reviews
        assert sum(map(abs, forecast_error.values())) <= 0.5 * sum(
            map(abs, baseline_error.values())
        )


def test_classifier_trains_only_on_messages_before_cutoff(lines):
    train_lines = [log_line("cart", EARLY, message=f"added item {i}") for i in range(3)]
    train_lines += [log_line("", EARLY, message=f"χρέωση card {i}") for i in range(2)]
    test_lines = [
        *[log_line("later", LATE, message="added item 9")] * 9,
        log_line(None, EARLY, message="χρέωση refused"),
        log_line("cart", LATE, message=""),
    ]
    invalid_lines = [
        log_line(None, LATE),
        log_line(None, message="added item 1"),
        "{made-up broken line",
    ]
    prediction = predict_categories(
        lines(train_lines + test_lines + invalid_lines), CUTOFF
    )
    assert_rows(
        prediction.lines,
        [
            *((i, "later", "cart") for i in range(5, 14)),
            (14, None, ""),
            (15, "cart", "cart"),
        ],
    )
    assert (prediction.held_out_lines, prediction.accuracy) == (10, 0.1)


def test_classifier_predicts_null_without_training_data(lines):
    prediction = predict_categories(
        lines([log_line(None, LATE, message="hello")]), CUTOFF
    )
    assert_rows(prediction.lines, [(0, None, None)])
    assert prediction.accuracy is None


def test_classifier_meets_accuracy_threshold_on_held_out_data(spark):
    prediction = predict_categories(
        Snapshot(spark, data_folder("sf0.01")).log_lines(), CUTOFF
    )
    assert prediction.held_out_lines > 1000 and prediction.accuracy > 0.75


def render_template(row):
    parts = row.template.split(PLACEHOLDER)
    values = json.loads(row.slot_values)
    return "".join(
        part + value for part, value in zip(parts, [*values, ""], strict=True)
    )


def test_template_word_slots_are_learned_per_service(lines, as_if_large):
    entities = ["basket", "coupon", "address"]
    shop_msgs = [
        f'rendered "{view}" view with {i} {kind} rows'
        for i, view in enumerate(entities)
        for kind in entities
    ]
    shop_msgs += [
        f"{verb} order {i} in {i}ms"
        for i, verb in enumerate(["saved", "deleted", "loaded"])
    ]
    edge_cases = [
        "",
        "literal <*> mark <*",
        "two\nlines 10.0.0.1:80",
        "😀 " + "long " * 5000,
    ]
    raw_lines = [log_line("shop", message=text) for text in shop_msgs]
    raw_lines += [
        log_line("other", message=text) for text in [shop_msgs[0], *edge_cases]
    ]
    rows = (
        assign_templates(lines([*raw_lines, log_line(None), "made-up plain text 7"]))
        .orderBy("line_id")
        .collect()
    )
    assert [render_template(row) for row in rows] == [
        *shop_msgs,
        shop_msgs[0],
        *edge_cases,
        "",
        "made-up plain text 7",
    ]
    assert {row.template for row in rows if row.category == "shop"} == {
        'rendered "<*>" view with <*> <*> rows',
        *(f"{verb} order <*> in <*>ms" for verb in ["saved", "deleted", "loaded"]),
    }
    assert (
        rows[len(shop_msgs)].template == 'rendered "basket" view with <*> basket rows'
    )
    assert len({row.template_id for row in rows}) == len(
        {(row.category, row.template) for row in rows}
    )


def test_stack_trace_collapses_to_one_slot_regardless_of_depth(lines):
    messages = [
        "failed" + "\n\tat step" * depth + "\ncaused by nothing" for depth in (1, 30)
    ]
    rows = (
        assign_templates(lines([log_line("a", message=text) for text in messages]))
        .orderBy("line_id")
        .collect()
    )
    assert [(row.template, render_template(row)) for row in rows] == [
        ("failed\n<*>\ncaused by nothing", m) for m in messages
    ]


def test_template_mining_iterates_until_convergence(lines):
    base = ["one", "two", "three", "four", "five"]
    messages = [base] + [
        ["7"] * i + [word] + base[i + 1 :]
        for i in range(5)
        for word in ("this", "that")
    ]
    result_df = assign_templates(
        lines([log_line("a", message=" ".join(["sent", *words])) for words in messages])
    )
    assert_rows(result_df.select("template").distinct(), [("sent" + " <*>" * 5,)])


def test_small_template_set_reconstructs_all_snapshot_messages(spark):
    data_dir = data_folder("sf0.01")
    rows = mine_log_templates(spark, data_dir).collect()
    _, messages = run_sql(data_dir, LINE_MESSAGES_SQL)
    assert sorted((row.line_id, render_template(row)) for row in rows) == sorted(
        messages
    )
    basket_api_templates = [
        row.template for row in rows if row.category == "basket-api"
    ]
    assert len(set(basket_api_templates)) * 25 < len(basket_api_templates)


def test_injected_anomalies_are_detected_and_classified(lines):
    rng = random.Random(11)
    injected = {
        ("a", 3): "volume",
        ("a", 9): "volume",
        ("b", 5): "severity",
        ("c", 7): "wording",
    }
    raw_lines = []
    for category in "abcdefghij":
        for hour in range(24):
            count = {("a", 3): 0, ("a", 9): 200}.get(
                (category, hour), rng.randint(35, 45) + hour
            )
            for _ in range(count):
                signal = injected.get((category, hour)) if rng.random() < 0.5 else None
                severity = (
                    "ERROR"
                    if signal == "severity" or rng.random() < 0.03
                    else rng.choice(["INFO", None])
                )
                message = (
                    "disk on fire"
                    if signal == "wording"
                    else f"{rng.choice(['read', 'wrote'])} {count} rows"
                )
                raw_lines.append(
                    log_line(category, f"2021-04-09T{hour:02}:10:00", severity, message)
                )
    edge_cases = [
        log_line("once", "2021-04-09T01:00:00"),
        log_line("j", "1999-01-01T00:00:00", "INFO", "read 1 rows"),
    ]
    scored_df = score_hours(lines(raw_lines + edge_cases))
    assert scored_df.count() == 242
    assert (
        scored_df.filter(F.isnan("anomaly_score") | F.isnull("anomaly_score")).count()
        == 0
    )
    flagged = collect_rows(
        scored_df.filter("is_anomaly").select("category", "hour_start", "main_sign")
    )
    assert {
        (category, hour.hour): signal for category, hour, signal in flagged
    } == injected
