"""Test that the officer index stays in sync with the theft table across all kinds of writes."""

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from roadledger.plans import loading, maintenance, rebuild, reports, storage
from roadledger.registry.layout import open_layout
from roadledger.sources import store as stores
from roadledger.sources.bucketed import BucketedTable
from roadledger.sources.store import Append, Drop, Store, Upsert
from roadledger.sources.tables import DataFolder, open_working_copy
from roadledger.streaming import intake
from tests.compare import assert_rows_equal
from tests.datasets import (
    to_feed_rows,
    frame,
    person,
    person_id,
    theft,
    vehicle,
    write_tables,
)
from tests.test_streaming import Inbox, run_until_caught_up


def make_thefts(theft_ids):
    return [theft(n, officer_id=person_id(n % 3), damage=100 * n) for n in theft_ids]


def write_registry(directory, stored=range(1, 7)):
    parent_tables = {
        "person": [person(0), person(1), person(2)],
        "vehicle": [vehicle(0)],
    }
    feed_rows = to_feed_rows([*make_thefts(range(10, 16)), theft(0, stolen=5)])
    return write_tables(
        directory, **parent_tables, theft=make_thefts(stored), theft_feed=feed_rows
    )


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_registry(tmp_path / "data")


@pytest.fixture
def indexed(spark, data_dir, store):
    open_working_copy(
        DataFolder(spark, data_dir), store.root, "theft", "person", "vehicle"
    )
    storage.thefts_by_officer(spark, store.root, store.root, buckets=2)
    return Store(spark, store.root)


def assert_index_in_sync(store, expected_count):
    reopened = Store(store.spark, store.root)
    assert reopened.read("theft").count() == expected_count
    assert_rows_equal(open_layout(reopened).read(), reopened.read("theft"))
    return set(open_layout(reopened).parts)


def test_report_refreshes_index_only_when_source_changes(spark, data_dir, store):
    def check_report_and_list_files():
        report_df = storage.officer_stats_from_layout(spark, data_dir, store.root)
        assert_rows_equal(report_df, reports.officer_theft_stats(spark, data_dir))
        return sorted(Path(store.root).rglob("*"))

    assert check_report_and_list_files() == check_report_and_list_files()
    write_registry(Path(data_dir), stored=range(2, 8))
    assert check_report_and_list_files() == check_report_and_list_files()
    loading.load_thefts(spark, data_dir, store.root)
    assert_index_in_sync(store, 12)


@pytest.mark.parametrize("order", [1, -1])
def test_load_and_lookup_share_store_in_either_order(spark, data_dir, store, order):
    for job in (loading.load_thefts, storage.current_officer_thefts)[::order]:
        job(spark, data_dir, output_dir=store.root)
    assert_index_in_sync(store, 12)
    result_df = maintenance.officer_thefts(spark, store.root, person_id(1))
    assert_rows_equal(
        result_df.select("theft_id", "damage"),
        [(1, 100), (4, 400), (7, 1000), (10, 1300)],
    )


def test_inserts_append_to_index_and_rebuilds_replace_it(spark, data_dir, indexed):
    initial_parts = assert_index_in_sync(indexed, 6)
    inbox = Inbox(indexed, "theft_feed")
    inbox.deliver(to_feed_rows(make_thefts(range(3)), first_seq=100))
    run_until_caught_up(intake.ingest_thefts, inbox.stream, store=indexed)
    assert initial_parts < (parts_after_stream := assert_index_in_sync(indexed, 9))

    loading.replace_thefts(spark, data_dir, indexed.root)
    assert not parts_after_stream & (
        parts_after_replace := assert_index_in_sync(indexed, 6)
    )
    rebuild.load_registry(spark, data_dir, indexed.root)
    assert not parts_after_replace & assert_index_in_sync(indexed, 12)
    assert open_layout(indexed).read().count() == 6
    report_df = storage.officer_stats_from_layout(spark, indexed.root)
    assert all(indexed.root in file for file in report_df.inputFiles())
    assert_rows_equal(report_df, reports.officer_theft_stats(spark, indexed.root))


def test_interrupted_commit_leaves_table_and_index_unchanged(
    spark, data_dir, indexed, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(BucketedTable, "follow", raise_interrupted)
        loading.load_thefts(spark, data_dir, indexed.root)
    assert_index_in_sync(indexed, 6)
    loading.load_thefts(spark, data_dir, indexed.root)
    assert_index_in_sync(indexed, 12)


def test_compactions_upserts_and_drops_propagate_to_index(spark, indexed, monkeypatch):
    monkeypatch.setattr(stores, "APPENDS_PER_MERGE", 2)
    for theft_id in (20, 21):
        indexed.commit(
            {"theft": Append(frame(spark, make_thefts([theft_id]), "theft"))}
        )
    assert len(assert_index_in_sync(indexed, 8)) == 2

    thefts_df = indexed.read("theft")
    reassigned_df = thefts_df.where("theft_id = 1").withColumn(
        "officer_id", lit(person_id(2))
    )
    indexed.commit(
        {"theft": Upsert(reassigned_df, ["theft_id"], thefts_df.where("theft_id = 20"))}
    )
    assert_index_in_sync(indexed, 7)
    indexed.commit({"theft": Drop()})
    with pytest.raises(KeyError, match="aren't organised"):
        open_layout(indexed)
