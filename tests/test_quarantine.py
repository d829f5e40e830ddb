"""Test releasing orphan rows from quarantine once their parent records are loaded."""

from threading import Barrier

import pytest

from roadledger.plans import loading, maintenance
from roadledger.registry import intake, ledger, loaders
from roadledger.registry.quarantine import release_orphans
from roadledger.runtime.filesystem import Folder
from roadledger.schema import FEEDS, TABLES
from roadledger.sources.store import Store
from roadledger.sources.tables import DataFolder, open_working_copy
from tests.compare import assert_rows_equal, rows_of
from tests.datasets import (
    to_feed_rows,
    fine,
    frame,
    penalty,
    person,
    person_id,
    theft,
    vehicle,
    write_tables,
)


@pytest.fixture
def loaded(spark, tmp_path):
    """Return a store with person 1 loaded after the rows referencing them and person 2 missing."""
    data_dir = write_tables(
        tmp_path / "data",
        person=[person(0)],
        fine=[fine(40, 1, 6)],
        person_feed=to_feed_rows([person(1, score=2)]),
        vehicle_feed=to_feed_rows(
            [vehicle(1, 1), vehicle(2, 1), vehicle(1, 1), vehicle(2, 0)]
        ),
        theft_feed=to_feed_rows(
            [theft(0, 1), theft(0, 1, officer_id=person_id(2)), theft(0, damage=-1)]
        ),
        penalty_feed=to_feed_rows(
            [
                penalty(1, 2),
                penalty(1, None, "ban"),
                penalty(1, 1),
                penalty(2, 11),
                penalty(0, 11),
            ]
        ),
    )
    table_names = (table.name for table in TABLES)
    root = open_working_copy(
        DataFolder(spark, data_dir), str(tmp_path / "store"), *table_names
    ).root
    load_jobs = (
        loading.ingest_fines,
        loading.load_thefts,
        loading.load_vehicles,
        loading.load_people,
    )
    for job in load_jobs:
        job(spark, data_dir, root)
    return Store(spark, root)


def test_orphans_are_released_when_parent_records_arrive(spark, loaded, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Folder, "publish_text", raise_interrupted)
        release_orphans(loaded)
    assert Store(spark, loaded.root).version == loaded.version

    resolved = [
        ("vehicle_feed", 1, "accepted", None, None, None),
        ("vehicle_feed", 2, "duplicate", None, None, None),
        ("vehicle_feed", 3, "duplicate", None, None, None),
        ("theft_feed", 1, "accepted", 1, None, None),
        ("penalty_feed", 1, "accepted", 42, 10, None),
        ("penalty_feed", 2, "accepted", 2, None, None),
        ("penalty_feed", 3, "accepted", 43, 11, 3),
    ]
    pending = [("theft_feed", 2), ("penalty_feed", 4)]
    result_df = maintenance.release_quarantine(spark, loaded.root)
    assert_rows_equal(
        result_df, resolved + [(*row, "orphan", None, None, None) for row in pending]
    )

    store = Store(spark, loaded.root)
    assert set(rows_of(loaded.read("ban"))) < set(rows_of(store.read("ban")))
    assert_rows_equal(
        store.read("ban_cause").select("ban_id", "fine_id"), [(1, 41), (3, 43)]
    )
    assert_rows_equal(
        store.read("theft_feed_quarantine").select("seq", "reasons"),
        [(2, "officer_id:unknown_parent"), (3, "damage:negative,vin:unknown_parent")],
    )
    duplicates_df = store.read("vehicle_feed_quarantine").select("seq", "reasons")
    assert_rows_equal(duplicates_df, [(2, "duplicate"), (3, "duplicate")])
    assert not release_orphans(store) and store.version == loaded.version + 1

    new_person_df = frame(spark, to_feed_rows([person(2)], first_seq=2), "person_feed")
    store.commit(loaders.admit_people(store, new_person_df))
    released = [
        (*pending[0], "accepted", 2, None, None),
        (*pending[1], "accepted", 44, 11, 4),
    ]
    assert_rows_equal(
        maintenance.release_quarantine(spark, store.root), resolved + released
    )
    store = Store(spark, store.root)
    recomputed_df = ledger.current_scores(store.read("person"), store.read("fine"))
    assert_rows_equal(store.read("score").select("person_id", "score"), recomputed_df)
    assert store.read("penalty_feed_quarantine").isEmpty()


def test_release_is_noop_without_quarantine_tables(spark, store):
    assert maintenance.release_quarantine(spark, store.root).isEmpty()
    assert Store(spark, store.root).version == 0


def test_feeds_are_validated_concurrently_and_in_isolation(
    spark, tmp_path, monkeypatch
):
    barrier = Barrier(len(FEEDS), timeout=60)
    original_screen = intake.screen

    def screen_after_barrier(*args):
        barrier.wait()
        return original_screen(*args)

    monkeypatch.setattr(intake, "screen", screen_after_barrier)
    data_dir = write_tables(
        tmp_path,
        person=[person(0)],
        person_feed=to_feed_rows([person(1, score=2)]),
        vehicle_feed=to_feed_rows([vehicle(1, 1)]),
        penalty_feed=to_feed_rows([penalty(1, 9), penalty(0, 1)]),
    )
    assert_rows_equal(
        loading.load_then_release(spark, data_dir),
        [
            ("vehicle_feed", 1, "accepted", None, None, None),
            ("penalty_feed", 1, "accepted", 2, 11, 1),
        ],
    )
