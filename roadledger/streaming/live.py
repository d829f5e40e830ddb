"""Update the whole registry from all five feeds in a single streaming query.

Rows are ordered by `received_at`, then feed, then `seq`, and each is validated against the registry
state at that point: a fine is an orphan even if its driver arrives only a second later. New rows
must follow that order across batches, but rows may be redelivered at any time.

The loaders treat `seq` as the arrival order, so within a batch `seq` is replaced with the row
number (`turn`). The original `seq` is restored before receipts and quarantined rows are written.
"""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import StreamingQuery

from roadledger.operators.frames import union_all
from roadledger.operators.ordered import OrderedGroups, row_number
from roadledger.registry import intake, loaders
from roadledger.registry.intake import ACCEPTED, quarantine_table, receipt_table
from roadledger.registry.penalties import SCORE_TABLE, accept_penalties, init_scores
from roadledger.registry.validation import ACCEPTED_AT, screen
from roadledger.runtime.concurrency import run_concurrently
from roadledger.runtime.scratch import materialize, materialize_with_count
from roadledger.schema import (
    FEEDS,
    PENALTY_FEED,
    PERSON,
    PERSON_FEED,
    REGISTRATION,
    TABLES,
    THEFT,
    VEHICLE,
    VEHICLE_FEED,
    Feed,
    Table,
)
from roadledger.sources.store import Append, Changes, Store, Upsert
from roadledger.streaming.sink import write_stream_to_store


def keep_registry_current(
    people: DataFrame,
    vehicles: DataFrame,
    registrations: DataFrame,
    thefts: DataFrame,
    penalties: DataFrame,
    store: Store,
    **trigger: Any,
) -> StreamingQuery:
    """Apply all five feeds to the store's six tables and scores, with one commit per batch."""
    if SCORE_TABLE not in store:
        store.commit(init_scores(store.read("person"), store.read("fine")))
    streams = (people, vehicles, registrations, thefts, penalties)
    combined = union_all(
        df.withColumn("feed", lit(index)) for index, df in enumerate(streams)
    )
    return write_stream_to_store(
        combined, store, "live_registry", partial(_process_batch, store), trigger
    )


def read_outcomes(store: Store) -> DataFrame:
    """Return the `feed`, `seq`, `outcome`, `new_id` and `score_after` of every processed row."""

    def read_receipts(feed: Feed) -> DataFrame:
        receipts = store.read(receipt_table(feed))
        return receipts.withColumn("feed", lit(feed.name))

    new_id = coalesce(*(table.key for table in TABLES if table.fields[0].generated))
    columns = [loaders.normalize_outcome(), new_id.alias("new_id"), "score_after"]
    return union_all(map(read_receipts, FEEDS)).select("feed", "seq", *columns)


class _ParentsWithBatchRows:
    """Stored tables plus the batch's accepted people and vehicles, visible only to later rows."""

    def __init__(self, store: Store) -> None:
        self._store = store
        self._new: dict[str, list[DataFrame]] = {}

    def add(self, table: Table, changes: Changes) -> None:
        accepted = changes[receipt_table(table.feed())].rows.where(
            col("outcome") == ACCEPTED
        )
        self._new[table.name] = [
            accepted.drop("outcome").withColumnRenamed("seq", ACCEPTED_AT)
        ]

    def read(self, table: str) -> DataFrame:
        return union_all([self._store.read(table), *self._new.get(table, [])])


def _process_batch(store: Store, batch: DataFrame) -> Changes:
    dedup_tasks = [
        partial(intake.without_receipt, store, _filter_by_feed(batch, feed), feed)
        for feed in FEEDS
    ]
    new_rows = materialize(union_all(run_concurrently(store.spark, dedup_tasks)))
    ordered = OrderedGroups.of(new_rows, [], ["received_at", "feed", "seq"]).annotate(
        turn=row_number()
    )
    sequenced, row_count = materialize_with_count(
        ordered.rows.withColumnRenamed("seq", "own_seq")
    )
    sequenced, parents = sequenced.withColumnRenamed(
        "turn", "seq"
    ), _ParentsWithBatchRows(store)

    def validate_feed(feed: Feed) -> DataFrame:
        df = _filter_by_feed(sequenced, feed).select(feed.schema.names)
        return materialize(
            screen(df, feed, intake.prune_parents(parents, df, feed, row_count))
        )

    def accept_events(table: Table) -> Changes:
        return loaders.accept_events(
            validate_feed(table.feed()), table, store.last_id(table.name)
        )

    parents.add(
        PERSON, people := loaders.accept_people(store, validate_feed(PERSON_FEED))
    )
    parents.add(
        VEHICLE, vehicles := loaders.accept_vehicles(store, validate_feed(VEHICLE_FEED))
    )
    event_tasks = [
        partial(accept_events, REGISTRATION),
        partial(accept_events, THEFT),
        lambda: accept_penalties(store, validate_feed(PENALTY_FEED), parents),
    ]
    registrations, thefts, penalties = run_concurrently(store.spark, event_tasks)

    changes = people | vehicles | registrations | thefts | penalties
    initial_scores = people[SCORE_TABLE].rows
    updated_scores = penalties[SCORE_TABLE].rows
    scores = initial_scores.join(updated_scores, PERSON.key, "left_anti").unionByName(
        updated_scores
    )
    changes[SCORE_TABLE] = Upsert(scores, [PERSON.key])
    for feed in FEEDS:
        for audit_table in (receipt_table(feed), quarantine_table(feed)):
            changes[audit_table] = Append(
                _restore_original_seq(
                    changes[audit_table].rows, _filter_by_feed(sequenced, feed)
                )
            )
    return changes


def _restore_original_seq(df: DataFrame, seq_mapping: DataFrame) -> DataFrame:
    """Replace each row's batch row number with its original `seq`.

    Spark estimates two columns of such a wide table at a thirtieth of its size. Without the merge
    hint, it would broadcast millions of rows for all of a commit's audit tables at once.
    """
    joined = df.join(seq_mapping.select("seq", "own_seq").hint("merge"), "seq")
    return joined.withColumn("seq", col("own_seq")).drop("own_seq")


def _filter_by_feed(batch: DataFrame, feed: Feed) -> DataFrame:
    return batch.where(col("feed") == FEEDS.index(feed))
