"""Reprocess quarantined inserts whose missing person or vehicle has since arrived.

Orphan rows are replayed as received through the regular loaders: vehicles first, since other rows
may reference them, and each feed in `seq` order. Their IDs follow the tables' current maximum, and
a fine adds its points to its driver's current score. Existing IDs and bans are unchanged, and no
source feed is read. Other rejected rows would fail again, so they aren't retried.
"""

from __future__ import annotations

from collections import ChainMap
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from roadledger.operators.frames import create_empty_df, union_all
from roadledger.registry import loaders
from roadledger.registry.intake import (
    ACCEPTED,
    prune_parents,
    quarantine_table,
    receipt_table,
)
from roadledger.registry.penalties import accept_penalties
from roadledger.registry.validation import ORPHAN, screen
from roadledger.runtime.concurrency import run_concurrently
from roadledger.runtime.scratch import materialize_with_count, scratch_scope
from roadledger.schema import (
    PENALTY_FEED,
    REGISTRATION,
    REGISTRATION_FEED,
    THEFT,
    THEFT_FEED,
    VEHICLE_FEED,
    Feed,
)
from roadledger.sources.store import Append, Changes, Store, Upsert
from roadledger.sources.tables import TableSource

_EVENT_FEEDS = (REGISTRATION_FEED, THEFT_FEED, PENALTY_FEED)
_RECEIPTS_SCHEMA = """
    feed string, seq long, outcome string, registration_id long, theft_id long, fine_id long,
    ban_id long, score_after long
"""


def released_table(feed: Feed) -> str:
    """Return the name of the table that lists the `seq` of each resolved orphan."""
    return f"{feed.name}_released"


def release_orphans(store: Store, parents: TableSource | None = None) -> bool:
    """Retry all orphans in one commit and return whether anything changed.

    Tables, scores, receipts and quarantines are updated atomically. A row that is still rejected
    stays quarantined with updated reasons. If no parent has arrived, nothing is written.
    """
    parents = parents or store
    with scratch_scope():
        vehicle_changes = _retry_orphans(store, VEHICLE_FEED, parents)
        retry_tasks = [
            partial(
                _retry_orphans,
                store,
                feed,
                _ParentsWithPendingRows(parents, vehicle_changes),
            )
            for feed in _EVENT_FEEDS
        ]
        changes = ChainMap(vehicle_changes, *run_concurrently(store.spark, retry_tasks))
        if changes:
            store.commit(changes)
    return bool(changes)


def get_retry_outcomes(store: Store) -> DataFrame:
    """Return the current outcome of each insert that was ever an orphan.

    The columns are `feed`, `seq`, `outcome`, the `new_id` of an accepted event, and for a fine its
    `score_after` and the `automatic_ban_id` that it triggered.
    """
    outcome_dfs = [create_empty_df(store.spark, _RECEIPTS_SCHEMA)]
    for feed in (VEHICLE_FEED, *_EVENT_FEEDS):
        receipts = store.read_or_empty(receipt_table(feed), _RECEIPTS_SCHEMA)
        released = store.read_or_empty(released_table(feed), "seq long")
        unresolved = receipts.where(col("outcome") == ORPHAN)
        retried = unresolved.unionByName(receipts.join(released, "seq", "left_semi"))
        outcome_dfs.append(retried.withColumn("feed", lit(feed.name)))
    return union_all(outcome_dfs).select(
        "feed",
        "seq",
        "outcome",
        coalesce("registration_id", "theft_id", "fine_id", "ban_id").alias("new_id"),
        "score_after",
        when(isnotnull("fine_id"), col("ban_id")).alias("automatic_ban_id"),
    )


@dataclass(frozen=True)
class _ParentsWithPendingRows:
    """A view of the parent tables that includes uncommitted appends."""

    parents: TableSource
    changes: Changes

    def read(self, table: str) -> DataFrame:
        rows = self.parents.read(table)
        return (
            rows.unionByName(self.changes[table].rows)
            if table in self.changes
            else rows
        )


def _retry_orphans(store: Store, feed: Feed, parents: TableSource) -> Changes:
    """Revalidate a feed's orphans and return changes for rows whose rejection reasons changed."""
    quarantine_name = quarantine_table(feed)
    receipts_name = receipt_table(feed)
    if quarantine_name not in store:
        return {}
    orphans, orphan_count = materialize_with_count(
        store.read(quarantine_name).where(col("outcome") == ORPHAN)
    )
    revalidated = screen(
        orphans, feed, prune_parents(parents, orphans, feed, orphan_count)
    )
    changed_rows, changed_count = materialize_with_count(
        revalidated.join(orphans, ["seq", "reasons"], "left_anti")
    )
    if not changed_count:
        return {}

    changes = _accept_rows(store, changed_rows, feed, parents)
    receipts = changes[receipts_name].rows
    outcome = col("outcome")
    return changes | {
        receipts_name: Upsert(receipts, ["seq"]),
        quarantine_name: Upsert(
            changes[quarantine_name].rows, ["seq"], receipts.where(outcome == ACCEPTED)
        ),
        released_table(feed): Append(receipts.where(outcome != ORPHAN).select("seq")),
    }


def _accept_rows(
    store: Store, validated: DataFrame, feed: Feed, parents: TableSource
) -> Changes:
    if feed is VEHICLE_FEED:
        return loaders.accept_vehicles(store, validated)
    if feed is PENALTY_FEED:
        return accept_penalties(store, validated, parents)
    table = REGISTRATION if feed is REGISTRATION_FEED else THEFT
    return loaders.accept_events(validated, table, store.last_id(table.name))
