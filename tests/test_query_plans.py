"""Tests for physical plan properties that affect scalability but are not visible in query results."""

import re

import pytest

from siftwell.hours import HourRange
from siftwell.jobs.scores import score_hour
from siftwell.plans import logs, messages, scores, services, urls, words
from siftwell.sources.archive import ReviewArchive
from tests.support import data_folder, get_physical_plan, write_reviews


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "query, shuffles",
    [
        (messages.reviews_parse, 0),
        (logs.logs_classify, 0),
        (scores.reviews_hourly_all, 1),
        (scores.reviews_totals_counts, 1),
        (messages.reviews_reconcile_clocks, 1),
        (messages.approx_review_delays, 1),
        (services.log_error_patterns, 1),
        (logs.logs_status_counts, 2),
        (services.service_hourly_health, 2),
        (services.service_incidents, 2),
        (urls.top_urls_per_hour, 2),
        (urls.url_rolling_scores, 2),
        (words.approx_frequent_words, 2),
    ],
)
def test_plan_avoids_python_udfs_and_redundant_scans_parses_and_shuffles(
    spark, query, shuffles
):
    plan = get_physical_plan(query(spark, data_folder("sf0.001")))
    assert count_plan_nodes(plan, "Scan parquet") == 1
    assert plan.count("parseJson") <= 1
    assert count_plan_nodes(plan, "Exchange") == shuffles
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        urls.top_urls_per_hour,
        words.top_words_by_language,
        services.service_distinctive_words,
    ],
)
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, query):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_physical_plan(query(spark, data_folder("sf0.001"))),
    )


def test_url_leaderboard_avoids_single_partition_exchange(spark):
    assert "SinglePartition" not in get_physical_plan(
        urls.url_leaderboard(spark, data_folder("sf0.001"))
    )


def test_score_hour_prunes_partitions_and_columns_and_pushes_down_post_time_filter(
    spark, tmp_path
):
    for day in range(5, 9):
        write_reviews(tmp_path / f"2022110{day}/reviews-0000.00", ("u", 1.0, 0))
    scored_df = score_hour(
        ReviewArchive(spark, str(tmp_path)),
        HourRange.one_hour("20221106", 23),
        "post_time",
    )
    assert len(scored_df.inputFiles()) == 2
    assert "GreaterThanOrEqual(post_time,1667775600000)" in get_physical_plan(scored_df)
    assert (
        "ReadSchema: struct<url:string,score:double,post_time:bigint>"
        in get_physical_plan(scored_df)
    )
