"""Tests comparing URL reports with pure Python reference implementations, including edge cases and invalid rows."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean, median

import pytest
from pyspark.sql import functions as F

from siftwell.operators import ratings, trends
from tests.support import assert_rows, at

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
INVALID_REVIEWS = [
    (None, 1.0, 0),
    ("hot", None, 0),
    ("hot", float("nan"), 0),
    ("hot", 1.0, None),
    ("hot", 1.0, -(2**63)),
]


def make_random_reviews():
    rng = random.Random(7)
    urls = ["hot"] * 20 + [
        "",
        "Hot",
        "é",
        "￮",
        "😀",
        *(f"u{number}" for number in range(35)),
    ]
    scores = [0.5, 1.0, 2.5, 3.25, 4.0, 5.0, 5.0, -1.0, 10.0]
    return [
        (rng.choice(urls), rng.choice(scores), rng.randrange(-2 * DAY_MS, 2 * DAY_MS))
        for _ in range(400)
    ]


ROWS = make_random_reviews()


def group_scores_by(key_func, rows=ROWS):
    groups = defaultdict(list)
    for url, score, time in rows:
        groups[key_func(url, time)].append(score)
    return dict(groups)


def hour_start(epoch_hour):
    return at("1970-01-01") + timedelta(hours=epoch_hour)


@pytest.fixture
def archive(reviews, as_if_large):
    return reviews(ROWS + INVALID_REVIEWS)


def test_top_urls_per_hour(archive):
    expected = []
    for hour, hour_scores in group_scores_by(lambda url, time: time // HOUR_MS).items():
        scores_by_url = group_scores_by(
            lambda url, time: url, [row for row in ROWS if row[2] // HOUR_MS == hour]
        )
        for rank, url in enumerate(
            sorted(scores_by_url, key=lambda url: (-len(scores_by_url[url]), url))[:2],
            1,
        ):
            scores = scores_by_url[url]
            expected.append(
                (
                    hour_start(hour),
                    rank,
                    url,
                    len(scores),
                    fmean(scores),
                    len(scores) / len(hour_scores),
                )
            )
    assert_rows(trends.top_urls_per_hour(archive, count=2), expected)


def test_rolling_scores(archive):
    expected = []
    for (url, hour), scores in group_scores_by(
        lambda url, time: (url, time // HOUR_MS)
    ).items():
        window_scores = [
            score
            for row_url, score, time in ROWS
            if row_url == url and 0 <= hour - time // HOUR_MS < 24
        ]
        expected.append(
            (
                url,
                hour_start(hour),
                len(scores),
                len(window_scores),
                fmean(window_scores),
            )
        )
    assert_rows(trends.rolling_scores(archive), expected)


def test_burst_must_exceed_six_times_previous_24_hour_rate(reviews):
    def make_rows(url, baseline_count, hours_ago, current_count):
        return [(url, 5.0, -hours_ago * HOUR_MS)] * baseline_count + [
            (url, 1.0, 0)
        ] * current_count

    rows = make_rows("yes", 31, 24, 8) + make_rows("no", 32, 24, 8)
    rows += make_rows("forgotten", 32, 25, 8) + make_rows("few", 0, 1, 7)
    result_df = (
        trends.review_bursts(reviews(rows))
        .filter(F.col("hour_start") == hour_start(0))
        .drop("hour_start")
    )
    assert_rows(result_df, [("yes", 8, 1.0, 31, 5.0), ("forgotten", 8, 1.0, 0, None)])


def test_score_movers_compares_only_consecutive_days(reviews):
    result_df = trends.score_movers(
        reviews([("a", 1.0, -1), ("a", 4.0, 0), ("a", 5.0, 1), ("a", 2.0, 2 * DAY_MS)])
    )
    assert_rows(result_df, [("a", date(1970, 1, 1), 2, 4.5, 1, 1.0, 3.5)])


def test_distinct_urls_approximates_exact_counts(reviews):
    urls = {
        day: [f"u{number}" for number in range(day * 3000, day * 3000 + 9000)]
        for day in (0, 1, 6, 7)
    } | {20: [""]}
    rows = trends.distinct_urls(
        reviews([(url, 1.0, day * DAY_MS) for day in urls for url in urls[day] * 2])
    ).collect()
    assert len(rows) == len(urls)
    for row in rows:
        day = (row.day - date(1970, 1, 1)).days
        urls_7d = {
            url
            for other_day in urls
            if 0 <= day - other_day < 7
            for url in urls[other_day]
        }
        assert row.num_reviews == 2 * len(urls[day])
        assert (row.urls_day, row.urls_7d) == pytest.approx(
            (len(urls[day]), len(urls_7d)), rel=0.03
        )


def test_leaderboard(archive):
    scores_by_url = group_scores_by(lambda url, time: url)
    prior = sum(row[1] for row in ROWS) / len(ROWS) * 10
    rows = [
        (url, len(scores), fmean(scores), (sum(scores) + prior) / (len(scores) + 10))
        for url, scores in scores_by_url.items()
    ]
    ranked = sorted(rows, key=lambda row: (-row[3], -row[1], row[0]))
    assert_rows(
        ratings.leaderboard(archive),
        [(*row, rank) for rank, row in enumerate(ranked, 1)],
    )


def test_score_distribution(archive):
    expected = [
        (
            url,
            score,
            count,
            count / len(scores),
            sum(other <= score for other in scores) / len(scores),
            median(scores),
        )
        for url, scores in group_scores_by(lambda url, time: url).items()
        for score, count in Counter(scores).items()
    ]
    assert_rows(ratings.score_distribution(archive), expected)


def test_latest_score_is_selected_by_post_time_then_processing_time_then_score(frame):
    rows = [("a", 5.0, -1, 99), ("a", 4.0, 7, 1), ("a", 2.0, 7, 2), ("a", 1.0, 7, 2)]
    result_df = ratings.url_summary(
        frame(rows, "url string, score double, post_time long, processing_time long")
    )
    assert_rows(
        result_df,
        [
            (
                "a",
                4,
                at("1969-12-31T23:59:59.999"),
                at("1970-01-01T00:00:00.007"),
                2,
                2.0,
            )
        ],
    )


def huber_by_bisection(scores):
    def find_boundary(threshold):
        low, high = -1e4, 1e4
        for _ in range(80):
            mid = (low + high) / 2
            clipped_residual_sum = sum(max(-1, min(1, score - mid)) for score in scores)
            low, high = (mid, high) if clipped_residual_sum > threshold else (low, mid)
        return low

    return (find_boundary(1e-11) + find_boundary(-1e-11)) / 2


def test_robust_scores_match_bisection_reference(reviews, as_if_large):
    rng = random.Random(8)
    edge_cases = {
        "split": [1, 5],
        "touching": [1, 3],
        "pulled": [0.5, 4, 4],
        "one": [2],
        "wild": [-1e300, 0.1, 0.7, 3],
    }
    rows = ROWS + [
        (url, float(score), 0) for url, scores in edge_cases.items() for score in scores
    ]
    rows += [(f"r{rng.randrange(300)}", rng.randrange(60) / 10, 0) for _ in range(1200)]
    rows += [("fine", rng.gauss(3, 2), 0) for _ in range(600)]
    scores_by_url = group_scores_by(lambda url, time: url, rows)
    expected = [
        (url, len(scores), fmean(scores), huber_by_bisection(scores))
        for url, scores in scores_by_url.items()
    ]
    assert_rows(ratings.robust_scores(reviews(rows + INVALID_REVIEWS)), expected)
