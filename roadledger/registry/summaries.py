"""Materialized summaries that downstream consumers read instead of the theft table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roadledger.functions.ratios import ratio
from roadledger.operators.frames import union_all
from roadledger.registry.intake import record_outcomes, assign_outcomes, take_in
from roadledger.registry.reports import still_missing
from roadledger.registry.validation import sound_rows
from roadledger.schema import THEFT, THEFT_FEED, Feed
from roadledger.sources.store import Append, Changes, Replace, Store, Upsert
from roadledger.sources.tables import TableSource

SNAPSHOT_TABLE = "unrecovered_snapshot"
OFFICER_TOTALS_TABLE = "officer_theft_totals"

# The totals use a separate receipt table, so they can share a store with the theft loader.
_TOTALS_FEED = Feed(f"{OFFICER_TOTALS_TABLE}_feed", THEFT_FEED.fields)


def take_snapshot(theft: DataFrame) -> Changes:
    """Overwrite the snapshot of unrecovered thefts. It is not refreshed automatically."""
    return {SNAPSHOT_TABLE: Replace(still_missing(theft).select(THEFT.columns))}


def append_to_snapshot(store: Store, theft: DataFrame) -> Changes:
    """Append unrecovered thefts with an ID above the snapshot's high-water mark.

    IDs increase in arrival order, so file statistics let the scan skip older thefts. Status changes
    to older thefts aren't detected and require a full refresh with `take_snapshot`.
    """
    new_thefts = theft.where(col(THEFT.key) > store.last_id(SNAPSHOT_TABLE))
    candidates = theft if store.read(SNAPSHOT_TABLE).isEmpty() else new_thefts
    return {SNAPSHOT_TABLE: Append(still_missing(candidates))}


def init_officer_totals(theft: DataFrame) -> Changes:
    """Initialize each officer's totals from the stored thefts."""
    return {
        OFFICER_TOTALS_TABLE: Replace(
            _aggregate_totals(_to_officer_deltas(theft, merged=False))
        )
    }


def merge_officer_totals(
    store: Store, rows: DataFrame, parents: TableSource | None = None
) -> Changes:
    """Merge the valid rows of a theft feed into the totals, without reading the stored thefts."""
    validated = take_in(store, rows, _TOTALS_FEED, parents)
    batch_totals = _aggregate_totals(
        _to_officer_deltas(sound_rows(validated, _TOTALS_FEED), merged=True)
    )
    existing_totals = store.read(
        OFFICER_TOTALS_TABLE, matching=batch_totals.select("officer_id")
    )
    outcomes = assign_outcomes(validated)
    changes = record_outcomes(_TOTALS_FEED, outcomes, outcomes.select("seq", "outcome"))
    return changes | {
        OFFICER_TOTALS_TABLE: Upsert(
            _aggregate_totals(union_all([existing_totals, batch_totals])),
            ["officer_id"],
        )
    }


def _to_officer_deltas(theft: DataFrame, merged: bool) -> DataFrame:
    return theft.select(
        "officer_id",
        lit(1).alias("theft_count"),
        lit(int(merged)).alias("merged_count"),
        col("damage").alias("total_damage"),
    )


def _aggregate_totals(deltas: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name)
        for name in ("theft_count", "merged_count", "total_damage")
    ]
    totals = deltas.groupBy("officer_id").agg(*sums)
    return totals.withColumn(
        "avg_damage", ratio(col("total_damage"), col("theft_count"))
    )
