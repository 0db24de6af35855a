"""Tests for merging staged category lists into the text registry."""

import os
from unittest import mock

import pytest

from siftwell.jobs import registry as jobs
from siftwell.sources.category_lists import REGISTRY_PREFIX, CategoryLists
from siftwell.sources.files import FileStore
from tests.support import (
    Stopped,
    assert_rows,
    at,
    log_line,
    remove_files,
    stopped_at,
    write_file,
)

STAGED_LIST_NAME = "categories-2021-04-08-17.txt"


@pytest.fixture
def folder(tmp_path):
    lists_dir = tmp_path / "lists"
    write_file(lists_dir / REGISTRY_PREFIX, "cart", "pay")
    write_file(lists_dir / f"{REGISTRY_PREFIX}.bak", "old\r")
    write_file(lists_dir / f"{REGISTRY_PREFIX}.d/draft", "draft")
    write_file(
        lists_dir / f"{STAGED_LIST_NAME}-00000-of-00002", "pay", "", "web ui\x1fPay"
    )
    (lists_dir / f"{STAGED_LIST_NAME}-00001-of-00002").write_text("web")
    write_file(lists_dir / "categories-2021-04-08-09.txt", "web", "early")
    write_file(lists_dir / "categories-2021-04-08-24.txt", "misdated")
    return lists_dir


def registered(lists_dir):
    return (lists_dir / REGISTRY_PREFIX).read_text().split()


def test_merge_replaces_registry_then_cleans_up_only_staged_files(spark, folder):
    def clean_up(paths):
        assert registered(folder) == ["Pay", "cart", "old", "pay", "ui", "web"]
        remove_files(paths)

    other_files = {
        name for name in os.listdir(folder) if not name.startswith(STAGED_LIST_NAME)
    }
    merged_df = jobs.merge_staged(spark, str(folder), STAGED_LIST_NAME, retire=clean_up)
    assert_rows(
        merged_df.filter("is_new").select("category"), zip(["web", "ui", "Pay"])
    )
    assert set(os.listdir(folder)) == other_files
    assert (
        jobs.merge_staged(spark, str(folder), STAGED_LIST_NAME, retire=clean_up)
        .filter("is_new")
        .count()
        == 0
    )


def test_merge_keeps_staged_files_without_cleanup_callback(spark, folder):
    files_before = set(os.listdir(folder))
    jobs.merge_staged(spark, str(folder), STAGED_LIST_NAME)
    assert set(os.listdir(folder)) == files_before


def test_interrupted_merge_can_be_retried_without_data_loss(spark, folder):
    with stopped_at(FileStore, "replace"):
        jobs.merge_staged(spark, str(folder), STAGED_LIST_NAME, retire=remove_files)
    assert registered(folder) == ["cart", "pay"]
    assert (
        jobs.merge_staged(
            spark, str(folder), STAGED_LIST_NAME, retire=remove_files
        ).count()
        == 6
    )


def test_missing_registry_is_treated_as_empty(spark, tmp_path):
    assert (
        jobs.merge_staged(spark, str(tmp_path / "new"), STAGED_LIST_NAME).count() == 0
    )
    write_file(tmp_path / "new" / STAGED_LIST_NAME, "first")
    assert_rows(
        jobs.merge_staged(spark, str(tmp_path / "new"), STAGED_LIST_NAME),
        [("first", True)],
    )


def test_merge_rejects_staging_prefix_that_matches_registry(spark, folder):
    with pytest.raises(ValueError, match="same files"):
        jobs.merge_staged(spark, str(folder), "categories-", retire=remove_files)


@pytest.mark.parametrize("shards", [1, 3])
def test_merge_recovers_all_categories_after_crash_during_swap(spark, folder, shards):
    def delete_target_and_fail(store, source, target):
        os.remove(target)
        raise Stopped

    with mock.patch.object(FileStore, "replace", delete_target_and_fail), pytest.raises(
        Stopped
    ):
        jobs.merge_staged(spark, str(folder), STAGED_LIST_NAME, registry_shards=shards)
    assert not (folder / REGISTRY_PREFIX).exists()
    merged_df = jobs.merge_staged(spark, str(folder), "nothing", registry_shards=shards)
    assert_rows(
        merged_df.select("category"), zip(["Pay", "cart", "old", "pay", "ui", "web"])
    )
    assert (len(registered(folder)) == 6) == (shards == 1)


def test_merge_all_staged_merges_every_list_with_a_valid_date(spark, folder):
    merged_df = jobs.merge_all_staged(spark, str(folder), retire=remove_files)
    subset_df = merged_df.filter(
        merged_df.category.isin("web", "pay", "cart", "misdated")
    )
    hour_09 = at("2021-04-08T09")
    hour_17 = at("2021-04-08T17")
    assert_rows(
        subset_df,
        [
            ("web", True, 2, hour_09),
            ("pay", False, 1, hour_17),
            ("cart", False, 0, None),
        ],
    )
    assert [path.name for path in folder.glob("categories-2*")] == [
        "categories-2021-04-08-24.txt"
    ]
