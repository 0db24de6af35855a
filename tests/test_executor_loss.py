"""Tests that queries built on intermediate results survive the loss of the executors that computed them."""

import pytest

from siftwell.plans import logs, services, urls
from tests.support import assert_rows, data_folder, simulate_executor_loss, collect_rows


@pytest.mark.parametrize(
    "query",
    [
        urls.url_leaderboard,
        urls.url_robust_scores,
        logs.logs_recover_category,
        services.service_silences,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, as_if_large, query):
    result = query(spark, data_folder("sf0.001"))
    expected = collect_rows(result)
    simulate_executor_loss(spark)
    assert_rows(result, expected)
