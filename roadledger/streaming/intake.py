"""Streaming ingestion jobs that run the batch loaders on each micro-batch.

New rows must arrive in increasing `seq` order across batches, since ids, unique keys and bans all
depend on arrival order. Rows may be redelivered at any time. The result matches a single load.
"""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roadledger.registry import loaders
from roadledger.registry.penalties import SCORE_TABLE, admit_penalties, init_scores
from roadledger.sources.store import Store
from roadledger.sources.tables import TableSource
from roadledger.streaming.sink import write_stream_to_store


def ingest_people(feed: DataFrame, store: Store, **trigger: Any) -> StreamingQuery:
    """Load incoming person records into the store's `person` table."""
    build_changes = partial(loaders.admit_people, store)
    return write_stream_to_store(feed, store, "person_intake", build_changes, trigger)


def ingest_registrations(
    feed: DataFrame, store: Store, parents: TableSource | None = None, **trigger: Any
) -> StreamingQuery:
    """Load incoming registrations into the store's `registration` table."""
    build_changes = partial(loaders.admit_registrations, store, parents=parents)
    return write_stream_to_store(
        feed, store, "registration_intake", build_changes, trigger
    )


def ingest_thefts(
    feed: DataFrame, store: Store, parents: TableSource | None = None, **trigger: Any
) -> StreamingQuery:
    """Load incoming theft reports into the store's `theft` table."""
    build_changes = partial(loaders.admit_thefts, store, parents=parents)
    return write_stream_to_store(feed, store, "theft_intake", build_changes, trigger)


def ingest_penalties(
    feed: DataFrame, store: Store, parents: TableSource | None = None, **trigger: Any
) -> StreamingQuery:
    """Apply incoming fines and manual bans to the store's `fine`, `ban` and score tables."""
    if SCORE_TABLE not in store:
        store.commit(init_scores((parents or store).read("person"), store.read("fine")))
    build_changes = partial(admit_penalties, store, parents=parents)
    return write_stream_to_store(feed, store, "penalty_intake", build_changes, trigger)
