"""What the loads write, and that running them again changes nothing."""

from datetime import date

import pytest

from roadledger.plans import loading, scores, storage
from roadledger.registry.loaders import admit_people
from roadledger.registry.penalties import admit_penalties, init_scores, update_scores
from roadledger.runtime.concurrency import run_concurrently
from roadledger.schema import AUTOMATIC_BAN_REASON
from roadledger.sources.store import Store
from roadledger.sources.tables import DataFolder, OverlaySource, open_working_copy
from tests.compare import assert_rows_equal, rows_of
from tests.datasets import (
    to_feed_rows,
    fine,
    frame,
    penalty,
    person,
    person_id,
    write_tables,
)

# Each job that writes, and the tables that it leaves.
OUTPUT_TABLES_BY_JOB = {
    loading.load_people: ["person", "person_feed_receipt", "person_feed_quarantine"],
    loading.load_vehicles: [
        "vehicle",
        "vehicle_feed_receipt",
        "vehicle_feed_quarantine",
    ],
    loading.load_registrations: ["registration", "registration_feed_quarantine"],
    loading.ingest_fines: ["fine", "ban", "score", "penalty_feed_quarantine"],
    loading.replace_vehicles: ["vehicle"],
    scores.driver_scores: ["driver_score"],
    scores.automatic_bans: ["automatic_ban"],
    storage.rebuild_snapshot: [
        "theft",
        "theft_feed_quarantine",
        "unrecovered_snapshot",
    ],
    storage.refresh_snapshot: ["unrecovered_snapshot"],
    storage.update_officer_totals: ["officer_theft_totals"],
    storage.merge_vehicle_owners: ["vehicle"],
}


def test_a_second_run_leaves_every_table_as_it_was(spark, small_dir, tmp_path):
    def contents_after(job):
        output = str(tmp_path / job.__name__)
        job(spark, small_dir, output)
        return [
            rows_of(Store(spark, output).read(table))
            for table in OUTPUT_TABLES_BY_JOB[job]
        ]

    def run_twice(job):
        for first, second in zip(contents_after(job), contents_after(job)):
            assert first, job.__name__
            assert_rows_equal(second, first)

    run_concurrently(
        spark, [lambda job=job: run_twice(job) for job in OUTPUT_TABLES_BY_JOB]
    )


def test_merging_owners_changes_only_the_owner(spark, small_dir, tmp_path):
    report = storage.merge_vehicle_owners(spark, small_dir, str(tmp_path))
    stored = Store(spark, str(tmp_path)).read("vehicle")
    original = DataFolder(spark, small_dir).read("vehicle")
    assert_rows_equal(stored.drop("owner_id"), original.drop("owner_id"))
    assert_rows_equal(
        stored.select("vin", "owner_id"), report.select("vin", "owner_id")
    )
    again = storage.merge_vehicle_owners(spark, small_dir, str(tmp_path))
    assert again.where("action = 'updated'").isEmpty()


@pytest.fixture
def source(spark, tmp_path):
    """Driver 1 stands at 0 points, driver 2 at 8, and driver 3 has no score."""
    people = [
        person(0, badge_number=1),
        person(1),
        person(2, score=5),
        person(3, score=None),
    ]
    return DataFolder(
        spark, write_tables(tmp_path / "in", person=people, fine=[fine(40, 2, 3)])
    )


@pytest.fixture
def registry(source):
    store = open_working_copy(source, None, "person", "fine", "ban")
    store.commit(init_scores(store.read("person"), store.read("fine")))
    return store


def test_people_are_stored_typed_and_rejected_as_received(spark, registry):
    sent = [
        person(10, email="not an email"),
        person(10, badge_number="007", score="DEFAULT"),
        person(11, badge_number="6.5"),
        person(11, badge_number="8", score=""),
        person(12, badge_number="01"),
        person(1),
    ]
    registry.commit(
        admit_people(registry, frame(spark, to_feed_rows(sent), "person_feed"))
    )
    new = f"person_id >= '{person_id(10)}'"
    stored = [person(10, badge_number=7), person(11, badge_number=8, score=None)]
    assert_rows_equal(
        registry.read("person").where(new), frame(spark, stored, "person")
    )
    assert_rows_equal(
        registry.read("score").where(new).select("score"), [(0,), (None,)]
    )
    assert_rows_equal(
        registry.read("person_feed_quarantine").select(
            "seq", "badge_number", "reasons"
        ),
        [
            (1, None, "email:malformed"),
            (3, "6.5", "duplicate_badge"),
            (5, "01", "duplicate_badge"),
            (6, None, "duplicate_id"),
        ],
    )


def test_penalties_apply_in_order_of_arrival_across_overlapping_batches(
    spark, registry
):
    backdated = date(2001, 1, 1)
    sent = to_feed_rows(
        [
            penalty(1, 10),
            penalty(2, -5),
            penalty(1, 1, penalty_date=backdated, duration=77),
            penalty(3, None, "ban", reason="súd"),
            penalty(1, 0),
            penalty(2, 3),
            penalty(3, 50),
            penalty(9, 50),
        ]
    )
    for batch in (sent[:4], sent[2:]):
        registry.commit(admit_penalties(registry, frame(spark, batch, "penalty_feed")))

    assert_rows_equal(
        registry.read("penalty_feed_receipt"),
        [
            (1, "accepted", 41, 10, None),
            (2, "invalid", None, None, None),
            (3, "accepted", 42, 11, 1),
            (4, "accepted", None, None, 2),
            (5, "accepted", 43, 11, 3),
            (6, "accepted", 44, 11, 4),
            (7, "accepted", 45, None, None),
            (8, "orphan", None, None, None),
        ],
    )
    assert_rows_equal(
        registry.read("ban").where("ban_id <= 2"),
        [
            (1, person_id(1), person_id(0), AUTOMATIC_BAN_REASON, 77, backdated),
            (2, person_id(3), person_id(0), "súd", 30, date(2025, 1, 1)),
        ],
    )
    assert_rows_equal(
        registry.read("score").drop("person_id"),
        [(0, 0, 0, None), (11, 3, 2, 5), (11, 1, 1, 6), (None, 1, 1, 7)],
    )


def test_a_replayed_batch_adds_no_points_and_a_newcomer_gets_a_score(
    spark, source, store
):
    known_at_first = source.read("person").where(f"person_id = '{person_id(1)}'")
    store.commit(init_scores(known_at_first, source.read("fine")))
    batch = frame(spark, to_feed_rows([penalty(1, 4), penalty(2, 4)]), "penalty_feed")
    for _ in range(2):
        store.commit(update_scores(store, batch, OverlaySource(store, source)))
        assert_rows_equal(
            store.read("score"),
            [(person_id(1), 4, 1, 0, 1), (person_id(2), 12, 1, 1, 2)],
        )
