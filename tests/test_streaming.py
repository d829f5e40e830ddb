"""Test the streaming jobs, restarting them from their checkpoints for each batch."""

from datetime import date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from roadledger.plans import loading_sql
from roadledger.registry.penalties import bans_from_feed
from roadledger.schema import RELATIONS
from roadledger.sources.store import Replace, Store
from roadledger.sources.tables import DataFolder, read_stream, open_working_copy
from roadledger.streaming import intake, lookups, penalties, thefts, vehicles
from tests.compare import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.datasets import (
    to_arrow_table,
    to_feed_rows,
    fine,
    frame,
    penalty,
    person,
    person_id,
    theft,
    vehicle,
    vin,
)

NOON = datetime(2024, 6, 1, 12)


class Inbox:
    """A streaming file source backed by a folder that tests write Parquet files to."""

    def __init__(self, store, table):
        self._relation = RELATIONS[table]
        self._numbers = count()
        self._folder = Path(store.root).with_name(table)
        self._folder.mkdir()
        self.stream = read_stream(store.spark, self._relation, str(self._folder))

    def deliver(self, rows):
        staging_path = self._folder.with_suffix(".draft")
        pq.write_table(to_arrow_table(rows, self._relation.schema), staging_path)
        staging_path.rename(self._folder / f"{next(self._numbers)}.parquet")


def run_until_caught_up(job, *inputs, store):
    """Run the job over all available input on a newly opened store; return the store reopened."""
    job(*inputs, Store(store.spark, store.root), availableNow=True).awaitTermination()
    return Store(store.spark, store.root)


def run_batches(job, table, batches, *static_dfs, store):
    inbox = Inbox(store, table)
    for batch in batches:
        inbox.deliver(batch)
        store = run_until_caught_up(job, inbox.stream, *static_dfs, store=store)
    return store


def request(request_id, plate="A1", minutes=0, officer="o"):
    return (
        request_id,
        officer,
        None if minutes is None else NOON + timedelta(minutes=minutes),
        plate,
    )


@pytest.fixture
def people(spark):
    return frame(
        spark,
        [person(0), person(1), person(2, score=4), person(3, score=None)],
        "person",
    )


@pytest.fixture
def registration(spark):
    """Return plate history: vehicle 0 has OLD1, A1, then NEW1; vehicles 1 and 2 both have T1."""
    rows = [
        (1, vin(0), "o", "p", date(2020, 1, 1), "OLD1"),
        (2, vin(0), "o", "p", date(2023, 1, 1), "A1"),
        (3, vin(0), "o", "p", date(2025, 1, 1), "NEW1"),
        (4, vin(1), "o", "p", date(2020, 1, 1), "T1"),
        (5, vin(2), "o", "p", date(2021, 1, 1), "T1"),
    ]
    return frame(spark, rows, "registration")


def test_scores_include_initial_score_once(store, people):
    batches = [
        [fine(9, 2, 3), fine(8, 3, 1), fine(7, 7, 1)],
        [fine(1, 2, 5), fine(2, 1, 0)],
    ]
    store = run_batches(
        penalties.keep_driver_scores, "fine", batches, people, store=store
    )
    assert_rows_equal(
        store.read(penalties.FINED_DRIVERS_TABLE),
        [(person_id(1), 1, 0), (person_id(2), 2, 12), (person_id(3), 1, None)],
    )


def test_uses_rocksdb_state_store_and_preserves_session_config(spark, store, people):
    inbox = Inbox(store, "fine")
    original_conf = spark.conf.getAll
    inbox.deliver([fine(1, 1, 1)])
    query = penalties.keep_driver_scores(inbox.stream, people, store, availableNow=True)
    query.awaitTermination()
    assert "rocksdbSstFileSize" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.getAll == original_conf


def test_ban_state_persists_across_batches_and_late_fine_fails_query(store, people):
    inbox = Inbox(store, "fine")
    batches = [
        [fine(10, 1, 10), fine(11, 3, 50)],
        [fine(21, 1, 0), fine(20, 1, 1), fine(5, 2, 7)],
    ]
    for batch in batches:
        inbox.deliver(batch)
        run_until_caught_up(penalties.issue_bans, inbox.stream, people, store=store)

    inbox.deliver([fine(21, 1, 1), fine(30, 2, 1)])
    with pytest.raises(StreamingQueryException, match="fine 21 is not above"):
        run_until_caught_up(penalties.issue_bans, inbox.stream, people, store=store)
    bans_df = Store(store.spark, store.root).read(penalties.ISSUED_BANS_TABLE)
    assert_rows_equal(
        bans_df.select("fine_id", "score_after"), [(5, 11), (20, 11), (21, 11)]
    )


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before_commit", "after_commit"]
)
def test_batch_is_applied_exactly_once_after_crash(
    store, registration, monkeypatch, committed
):
    original_commit = Store.commit

    def crash(*args):
        if committed:
            original_commit(*args)
        raise RuntimeError("power cut")

    inbox = Inbox(store, "plate_request")
    inbox.deliver(
        [
            request(1),
            request(2, "?", 59),
            request(3, None, 60),
            request(4, minutes=None),
        ]
    )
    with monkeypatch.context() as patch:
        patch.setattr(Store, "commit", crash)
        with pytest.raises(StreamingQueryException, match="power cut"):
            run_until_caught_up(
                lookups.count_hourly, inbox.stream, registration, store=store
            )

    inbox.deliver([request(1), request(5, "", 30)])
    store = run_until_caught_up(
        lookups.count_hourly, inbox.stream, registration, store=store
    )
    assert_rows_equal(
        store.read(lookups.HOURLY_TABLE),
        [(NOON, 3, 2), (NOON + timedelta(hours=1), 1, 1)],
    )


def test_penalty_ingestion_deduplicates_and_quarantines_once(spark, store, people):
    seed_tables = {
        "fine": frame(spark, [fine(1, 2, 6)], "fine"),
        "ban": frame(spark, [], "ban"),
    }
    store.commit(
        {name: Replace(df) for name, df in (seed_tables | {"person": people}).items()}
    )
    feed_rows = to_feed_rows(
        [penalty(2, 0), penalty(2, -1), penalty(2, 1), penalty(3, None, "ban")]
    )
    store = run_batches(
        intake.ingest_penalties, "penalty_feed", [feed_rows[:3], feed_rows], store=store
    )

    bans_df = bans_from_feed(store).select("seq", "origin", "score_after")
    assert_rows_equal(bans_df, [(3, "automatic", 11), (4, "manual", None)])
    assert_rows_equal(
        store.read("fine").select("fine_id", "points"), [(1, 6), (2, 0), (3, 1)]
    )
    assert_rows_equal(
        store.read("penalty_feed_quarantine").select("reasons"), [("points:negative",)]
    )


@pytest.mark.parametrize(
    ("job", "feed", "sql"),
    [
        (intake.ingest_people, "person_feed", loading_sql.LOAD_PEOPLE),
        (
            intake.ingest_registrations,
            "registration_feed",
            loading_sql.LOAD_REGISTRATIONS,
        ),
        (intake.ingest_thefts, "theft_feed", loading_sql.LOAD_THEFTS),
    ],
    ids=["people", "registrations", "thefts"],
)
def test_overlapping_batches_match_single_load(
    spark, awkward_dir, tmp_path, job, feed, sql
):
    tables = ("person", "vehicle", "registration", "theft")
    store = open_working_copy(
        DataFolder(spark, awkward_dir), str(tmp_path / "store"), *tables
    )
    feed_rows = fetch_sql_rows(
        awkward_dir, f"SELECT DISTINCT * FROM {feed} ORDER BY seq"
    )
    store = run_batches(job, feed, [feed_rows[:-25], feed_rows[50:]], store=store)
    assert_matches_sql(store.read(f"{feed}_receipt"), awkward_dir, sql)


def test_streams_sharing_store_see_each_others_commits(spark, empty_dir, store):
    store = open_working_copy(
        DataFolder(spark, empty_dir), store.root, "person", "fine", "ban"
    )
    person_inbox = Inbox(store, "person_feed")
    penalty_inbox = Inbox(store, "penalty_feed")
    queries = [
        intake.ingest_people(person_inbox.stream, store),
        intake.ingest_penalties(penalty_inbox.stream, store),
    ]
    try:
        person_inbox.deliver(to_feed_rows([person(0, score=9)]))
        queries[0].processAllAvailable()
        person_inbox.deliver(to_feed_rows([person(1)], first_seq=2))
        penalty_inbox.deliver(to_feed_rows([penalty(0, 2)]))
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    scores_df = Store(spark, store.root).read("score")
    assert_rows_equal(
        scores_df, [(person_id(0), 11, 1, 1, 1), (person_id(1), 0, 0, 0, None)]
    )


def test_late_record_replaces_streamed_vehicle_but_not_preexisting_one(
    spark, store, people
):
    existing_df = frame(spark, [vehicle(0)], "vehicle")
    store.commit({"person": Replace(people), "vehicle": Replace(existing_df)})
    orphan, low_seq, mid_seq, high_seq, duplicate_of_existing = to_feed_rows(
        [vehicle(1, 9), vehicle(1, 1), vehicle(1, 2), vehicle(1, 3), vehicle(0, 3)]
    )
    batches = [
        [mid_seq, duplicate_of_existing, orphan],
        [high_seq, low_seq, orphan, mid_seq],
    ]
    store = run_batches(vehicles.merge_vehicles, "vehicle_feed", batches, store=store)

    assert_rows_equal(
        store.read("vehicle"), frame(spark, [vehicle(0), vehicle(1, 1)], "vehicle")
    )
    assert_rows_equal(
        vehicles.read_added_vehicles(store).select("vin", "seq"), [(vin(1), 2)]
    )
    rejected_rows = [
        (1, "orphan"),
        (3, "duplicate"),
        (4, "duplicate"),
        (5, "duplicate"),
    ]
    assert_rows_equal(
        store.read("vehicle_feed_quarantine").select("seq", "outcome"), rejected_rows
    )
    receipts_df = store.read("vehicle_feed_receipt").select("seq", "outcome")
    assert_rows_equal(receipts_df, [*rejected_rows, (2, "accepted")])


def test_each_request_is_answered_once(spark, store, registration):
    vehicles_df = frame(spark, [vehicle(index) for index in range(3)], "vehicle")
    batches = [
        [request(1), request(1), request(2, "T1")],
        [request(1), request(3, None, None)],
    ]
    store = run_batches(
        lookups.answer_plates,
        "plate_request",
        batches,
        registration,
        vehicles_df,
        store=store,
    )
    assert_rows_equal(
        store.read(lookups.ANSWERS_TABLE).select("request_id", "status", "message"),
        [
            (1, "found", "2010 Model"),
            (2, "ambiguous", None),
            (3, "not_found", "Vozidlo s špz  neexistuje v databázi."),
        ],
    )


def test_late_request_merges_two_sessions(store):
    def timestamp_at(minutes):
        return NOON + timedelta(minutes=minutes)

    on_time = [
        request(1),
        request(2, minutes=60),
        request(3, minutes=91),
        request(4, officer="p"),
    ]
    late = [request(5, minutes=30), request(1), request(6, minutes=-5, officer="p")]
    ignored = [request(7, minutes=None), request(8, officer=None)]
    batches = [on_time, late + ignored]
    store = run_batches(lookups.group_sessions, "plate_request", batches, store=store)
    assert_rows_equal(
        lookups.read_sessions(store),
        [
            ("o", timestamp_at(0), timestamp_at(60), 3),
            ("o", timestamp_at(91), timestamp_at(91), 1),
            ("p", timestamp_at(-5), timestamp_at(0), 2),
        ],
    )


def test_theft_statistics_accumulate(store, people):
    recovered_theft = theft(1, damage=4, status="nájdené")
    batches = [[theft(2, damage=1), theft(3, officer_id="?")], [recovered_theft]]
    store = run_batches(thefts.keep_theft_stats, "theft", batches, people, store=store)
    assert_rows_equal(
        store.read(thefts.THEFT_STATS_TABLE), [(person_id(0), 2, 1, 2.5, 50.0)]
    )


def test_alert_is_raised_regardless_of_arrival_order(store, registration):
    request_inbox = Inbox(store, "plate_request")
    theft_inbox = Inbox(store, "theft")
    today = NOON.date()
    tomorrow = NOON.date() + timedelta(days=1)
    non_alerting_thefts = [
        theft(3, theft_date=tomorrow),
        theft(4, status="nájdené"),
        theft(5, stolen=1),
    ]
    batches = [
        (
            [request(1), request(8, "OLD1"), request(9, "T1")],
            [theft(1), *non_alerting_thefts],
        ),
        ([request(1), request(2, officer=None)], [theft(2, theft_date=today)]),
    ]
    for request_rows, theft_rows in batches:
        request_inbox.deliver(request_rows)
        theft_inbox.deliver(theft_rows)
        streams = (request_inbox.stream, theft_inbox.stream)
        store = run_until_caught_up(
            thefts.alert_stolen_plates, *streams, registration, store=store
        )
    assert_rows_equal(
        store.read(thefts.ALERTS_TABLE).drop("plate", "vin"),
        [(1, 1, "o", 152), (2, 1, None, 152), (1, 2, "o", 0), (2, 2, None, 0)],
    )
