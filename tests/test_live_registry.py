"""Test streaming all five feeds together against a reference that inserts rows sequentially."""

import re
from datetime import datetime

from roadledger.registry.intake import quarantine_table, receipt_table, without_receipt
from roadledger.schema import FEEDS, TABLES, THEFT_FEED
from roadledger.sources.store import Append, Store
from roadledger.sources.tables import DataFolder, open_working_copy
from roadledger.streaming import live
from tests.compare import assert_rows_equal, connect, get_query_plan
from tests.datasets import (
    to_feed_rows,
    generate_edge_case_tables,
    penalty,
    person,
    theft,
    vehicle,
    write_tables,
)
from tests.one_at_a_time import live_outcomes
from tests.test_streaming import Inbox, run_until_caught_up

CUTOFF = datetime(2025, 1, 3)


def with_received_at(*timed_rows):
    rows = to_feed_rows([row for _, row in timed_rows], first_seq=10**6)
    return [
        row | {"received_at": CUTOFF.replace(second=second)}
        for row, (second, _) in zip(rows, timed_rows)
    ]


def test_rows_are_validated_against_earlier_arrivals(spark, tmp_path):
    extra_rows = {
        "person_feed": with_received_at(
            (7, person(900, score=1)), (5, person(900, score=9))
        ),
        "vehicle_feed": with_received_at(
            (4, vehicle(900, 900)), (5, vehicle(900, 900))
        ),
        "theft_feed": with_received_at(
            *((second, theft(0, 900, officer_id="8001010900")) for second in (5, 4))
        ),
        "penalty_feed": with_received_at(
            (4, penalty(900, 5)), (9, penalty(900, 1)), (6, penalty(900, 1))
        ),
    }
    tables = {
        name: rows + extra_rows.get(name, [])
        for name, rows in generate_edge_case_tables().items()
    }
    data_dir = write_tables(tmp_path / "data", **tables)
    table_names = [table.name for table in TABLES]
    store = open_working_copy(
        DataFolder(spark, data_dir), str(tmp_path / "store"), *table_names
    )

    inboxes = {feed.name: Inbox(store, feed.name) for feed in FEEDS}
    for end_time in (CUTOFF, datetime.max):
        for name, inbox in inboxes.items():
            inbox.deliver(
                [row for row in tables[name] if row["received_at"] < end_time]
            )
        streams = [inbox.stream for inbox in inboxes.values()]
        store = run_until_caught_up(live.keep_registry_current, *streams, store=store)

    with connect(data_dir) as connection:
        outcomes, scores = live_outcomes(connection)
    assert ("penalty_feed", 10**6, "orphan", None, None) in outcomes and scores[
        "8001010900"
    ] == 11
    assert_rows_equal(live.read_outcomes(store), outcomes)
    assert_rows_equal(store.read("score").select("person_id", "score"), scores.items())
    for name in inboxes:
        rejected = [
            (seq,)
            for feed, seq, outcome, *_ in outcomes
            if feed == name and outcome != "accepted"
        ]
        assert_rows_equal(store.read(f"{name}_quarantine").select("seq"), rejected)


def test_batch_is_not_broadcast_in_receipt_and_quarantine_joins(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "data", person=[person(0)])
    table_names = [table.name for table in TABLES]
    store = open_working_copy(
        DataFolder(spark, data_dir), str(tmp_path / "store"), *table_names
    )
    audit_tables = {
        name_fn(feed) for feed in FEEDS for name_fn in (receipt_table, quarantine_table)
    }
    join_strategies = {}
    original_commit = Store.commit

    def record_joins_and_commit(self, changes, *args):
        for table_name in audit_tables & set(changes):
            join_strategies[table_name] = re.search(
                r"\w+Join", get_query_plan(changes[table_name].rows)
            )[0]
        original_commit(self, changes, *args)

    monkeypatch.setattr(Store, "commit", record_joins_and_commit)
    inboxes = {feed.name: Inbox(store, feed.name) for feed in FEEDS}
    inboxes["penalty_feed"].deliver(to_feed_rows([penalty(0, 1), penalty(1, 1)]))
    run_until_caught_up(
        live.keep_registry_current,
        *(inbox.stream for inbox in inboxes.values()),
        store=store,
    )
    assert join_strategies == dict.fromkeys(audit_tables, "SortMergeJoin")


def test_existing_receipts_are_not_broadcast(spark, store):
    store.commit({receipt_table(THEFT_FEED): Append(spark.range(1000).toDF("seq"))})
    unprocessed_df = without_receipt(store, spark.range(1001).toDF("seq"), THEFT_FEED)
    assert_rows_equal(unprocessed_df, [(1000,)])
    assert "Broadcast" not in get_query_plan(unprocessed_df)
