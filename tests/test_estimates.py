"""Tests that approximate and sampling snapshot queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from statistics import fmean

import pytest

from siftwell.plans import logs, messages, urls, words
from tests.support import data_folder, collect_rows, run_sql


@pytest.fixture
def folder():
    return data_folder("sf0.1")


def test_distinct_urls(spark, folder):
    _, daily_rows = run_sql(folder, urls.URLS_BY_DAY_SQL)
    actual = {
        day: metrics
        for day, *metrics in urls.approx_distinct_urls(spark, folder).collect()
    }
    assert len(actual) == len(daily_rows)
    for day, count, daily_urls in daily_rows:
        weekly_urls = {
            url
            for other_day, _, other_urls in daily_rows
            if 0 <= (day - other_day).days < 7
            for url in other_urls
        }
        assert actual[day][0] == count
        assert actual[day][1:] == pytest.approx(
            [len(set(daily_urls)), len(weekly_urls)], rel=0.03
        )


def test_delay_quantiles(spark, folder):
    exact_delays = {
        (stage, hour): delays
        for stage, hour, delays in run_sql(folder, messages.SORTED_DELAYS_SQL)[1]
    }
    actual = collect_rows(messages.approx_review_delays(spark, folder))
    assert len(actual) == len(exact_delays)
    for stage, hour, count, *estimates, max_delay in actual:
        delays = exact_delays[stage, hour]
        assert (count, max_delay) == (len(delays), delays[-1])
        rank_tolerance = 0.002 * count + 1
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in delays
            assert (
                bisect_left(delays, estimate) + 1 - rank_tolerance
                <= quantile * count
                <= bisect_right(delays, estimate) + rank_tolerance
            )


def test_frequent_words(spark, folder):
    counts = {
        word: count for word, count, _ in run_sql(folder, words.WORD_COUNT_SQL)[1]
    }
    total = sum(counts.values())
    actual = words.approx_frequent_words(spark, folder).collect()
    assert {row.word for row in actual} >= {
        word for word, count in counts.items() if count * 1000 >= total
    }
    for word, estimate, total_words in actual:
        assert (
            counts[word] * 2000
            >= total_words
            == total
            >= abs(estimate - counts[word]) * 2000
        )


def test_samples_uniformly_within_each_service(spark, folder):
    ids_by_service = dict(run_sql(folder, logs.LINE_IDS_BY_SERVICE_SQL)[1])
    sample = logs.logs_sample_per_service(spark, folder).collect()
    assert (
        len({row.line_id for row in sample})
        == len(sample)
        == sum(min(len(ids), 20) for ids in ids_by_service.values())
    )
    assert (
        0.47
        < fmean(
            (ids_by_service[row.category].index(row.line_id) + 0.5) / row.category_lines
            for row in sample
        )
        < 0.53
    )


def test_robust_score_clipped_residuals_sum_to_zero(spark, folder):
    scores = dict(run_sql(folder, urls.SCORES_BY_URL_SQL)[1])
    actual = urls.url_robust_scores(spark, folder).collect()
    assert len(actual) == len(scores)
    for url, count, mean, robust_score in actual:
        assert (count, mean) == pytest.approx((len(scores[url]), fmean(scores[url])))
        assert sum(
            max(-1, min(1, score - robust_score)) for score in scores[url]
        ) == pytest.approx(0, abs=1e-8)
