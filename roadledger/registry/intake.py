"""Shared loader logic for ingesting each feed row exactly once and recording its outcome.

Each load writes two tables in addition to its target:

* `<feed>_receipt` has one row per ingested `seq`, with its outcome and assigned ids.
  A `seq` that already has a receipt is skipped, so feeds can be replayed or overlap.
* `<feed>_quarantine` has the raw rejected rows and their rejection reasons.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, when, xxhash64

from roadledger.operators.frames import union_all
from roadledger.registry.validation import (
    VALID,
    cast_field,
    extract_foreign_keys,
    screen,
)
from roadledger.runtime.scratch import materialize
from roadledger.schema import RELATIONS, Feed
from roadledger.sources.store import Append, Changes, Store
from roadledger.sources.tables import TableSource

ACCEPTED = "accepted"

# Up to this batch size, the foreign keys (at most three hashes per row) can be broadcast.
_SMALL_BATCH_ROWS = 500_000


@dataclass(frozen=True)
class _PrunedParents:
    """Parent tables pruned at scan time to roughly the rows that a small batch references."""

    parents: TableSource
    batch: DataFrame
    feed: Feed

    def read(self, table: str) -> DataFrame:
        foreign_keys_df = extract_foreign_keys(self.batch, self.feed, table)
        key_hashes_df = broadcast(
            foreign_keys_df.select(xxhash64("value").alias("_named"))
        )
        is_referenced = xxhash64(RELATIONS[table].key) == col("_named")
        return self.parents.read(table).join(key_hashes_df, is_referenced, "left_semi")


def receipt_table(feed: Feed) -> str:
    return f"{feed.name}_receipt"


def quarantine_table(feed: Feed) -> str:
    return f"{feed.name}_quarantine"


def take_in(
    store: Store, rows: DataFrame, feed: Feed, parents: TableSource | None
) -> DataFrame:
    """Validate the rows that have no receipt yet. `parents` defaults to the store."""
    parents = parents or store
    if receipt_table(feed) not in store:
        return materialize(screen(rows, feed, parents))

    # Incremental feeds arrive in many batches, so avoid shuffling all stored data for each one.
    size, min_seq, max_seq = rows.agg(count("*"), F.min("seq"), F.max("seq")).first()
    validated_df = screen(rows, feed, prune_parents(parents, rows, feed, size))
    return materialize(
        validated_df.join(
            _read_receipts(store, feed, min_seq, max_seq), "seq", "left_anti"
        )
    )


def prune_parents(
    parents: TableSource, batch_df: DataFrame, feed: Feed, size: int
) -> TableSource:
    """Prune parent tables to roughly the referenced rows if the batch `size` in rows is small."""
    return (
        _PrunedParents(parents, batch_df, feed)
        if size <= _SMALL_BATCH_ROWS
        else parents
    )


def without_receipt(store: Store, rows: DataFrame, feed: Feed) -> DataFrame:
    """Return the distinct rows that have not been ingested yet."""
    min_seq, max_seq = rows.agg(F.min("seq"), F.max("seq")).first()
    return rows.distinct().join(
        _read_receipts(store, feed, min_seq, max_seq), "seq", "left_anti"
    )


def assign_outcomes(
    validated_df: DataFrame, rejection: Column | None = None
) -> DataFrame:
    """Mark valid rows as accepted, unless `rejection` gives them another outcome."""
    is_valid = col("outcome") == VALID
    rejection_reason = when(is_valid, lit(rejection).cast("string"))
    outcome = coalesce(rejection_reason, when(is_valid, ACCEPTED), "outcome")
    return validated_df.withColumns(
        {"outcome": outcome, "reasons": coalesce(rejection_reason, "reasons")}
    )


def build_receipts(
    outcomes_df: DataFrame,
    feed: Feed,
    passthrough_cols: Sequence[str],
    typed_cols: Sequence[str],
) -> DataFrame:
    """Select `seq`, raw `passthrough_cols`, `outcome` and, for accepted rows, cast `typed_cols`."""
    is_accepted = col("outcome") == ACCEPTED
    typed_values = [
        when(is_accepted, cast_field(feed.field(name))).alias(name)
        for name in typed_cols
    ]
    return outcomes_df.select("seq", *passthrough_cols, "outcome", *typed_values)


def build_numbered_receipts(
    outcomes_df: DataFrame,
    accepted_df: DataFrame,
    result_cols: Sequence[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Select `seq`, `outcome`, the accepted rows' `result_cols` (e.g. ids) and `passthrough_cols`."""
    accepted_receipts_df = accepted_df.select(
        "seq", lit(ACCEPTED).alias("outcome"), *result_cols, *passthrough_cols
    )
    return union_all(
        [
            accepted_receipts_df,
            _filter_rejected(outcomes_df).select("seq", "outcome", *passthrough_cols),
        ]
    )


def record_outcomes(
    feed: Feed, outcomes_df: DataFrame, receipts_df: DataFrame
) -> Changes:
    """Return changes that append the receipts and quarantine the rejected rows."""
    quarantined_df = _filter_rejected(outcomes_df).select(
        *feed.schema.names, "outcome", "reasons"
    )
    return {
        receipt_table(feed): Append(receipts_df),
        quarantine_table(feed): Append(quarantined_df),
    }


def _read_receipts(
    store: Store, feed: Feed, lowest: int | None, highest: int | None
) -> DataFrame:
    """Read the receipts in a `seq` range, with a merge join hint to prevent a broadcast.

    Even millions of receipts are small enough on disk to fall under the broadcast threshold.
    """
    receipts_df = store.read_or_empty(receipt_table(feed), "seq long")
    return receipts_df.where(col("seq").between(lowest, highest)).hint("merge")


def _filter_rejected(outcomes_df: DataFrame) -> DataFrame:
    return outcomes_df.where(col("outcome") != ACCEPTED)
