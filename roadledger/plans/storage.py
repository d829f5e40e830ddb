"""Materialized tables for downstream reads: the snapshot, totals, merges and bucketed layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from roadledger.registry import layout, summaries
from roadledger.registry.loaders import load_feed
from roadledger.registry.plates import get_latest_registrations
from roadledger.registry.reports import still_missing
from roadledger.registry.summaries import (
    OFFICER_TOTALS_TABLE,
    SNAPSHOT_TABLE,
    take_snapshot,
)
from roadledger.runtime.scratch import materialize
from roadledger.schema import THEFT, VEHICLE
from roadledger.sources.bucketed import BucketedTable
from roadledger.sources.store import Store, Upsert
from roadledger.sources.tables import (
    DataFolder,
    OverlaySource,
    open_output_store,
    read_table,
    open_working_copy,
)


def create_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a snapshot of unrecovered thefts, overwriting any existing one, and read it back."""
    store = open_output_store(spark, output_dir)
    store.commit(take_snapshot(read_table(spark, data_dir, "theft")))
    return store.read(SNAPSHOT_TABLE)


def snapshot_staleness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new thefts after taking a snapshot, and flag the unrecovered thefts missing from it."""
    store = _load_thefts_after_snapshot(DataFolder(spark, data_dir), output_dir)
    snapshot_ids_df = store.read(SNAPSHOT_TABLE).select(
        "theft_id", lit(True).alias("in_snapshot")
    )
    current_df = still_missing(store.read("theft")).select(
        "theft_id", "vin", "theft_date", "damage"
    )
    return current_df.join(snapshot_ids_df, "theft_id", "left").fillna(
        {"in_snapshot": False}
    )


def rebuild_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new thefts, then atomically replace the stale snapshot and read it back."""
    store = _load_thefts_after_snapshot(DataFolder(spark, data_dir), output_dir)
    store.commit(take_snapshot(store.read("theft")))
    return store.read(SNAPSHOT_TABLE)


def refresh_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new thefts, then append the unrecovered ones to the snapshot without rewriting it."""
    store = _load_thefts_after_snapshot(DataFolder(spark, data_dir), output_dir)
    store.commit(summaries.append_to_snapshot(store, store.read("theft")))
    return store.read(SNAPSHOT_TABLE)


def update_officer_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge new theft reports into the stored per-officer totals.

    `action` is the cumulative effect of all merges on the officer's row: `inserted`, `updated` or
    `unchanged`.
    """
    source = DataFolder(spark, data_dir)
    store = open_output_store(spark, output_dir)
    if OFFICER_TOTALS_TABLE not in store:
        store.commit(summaries.init_officer_totals(source.read("theft")))
    feed_df = source.read("theft_feed")
    store.commit(
        summaries.merge_officer_totals(store, feed_df, OverlaySource(store, source))
    )

    merged_count = col("merged_count")
    action = (
        when(merged_count == 0, "unchanged")
        .when(merged_count == col("theft_count"), "inserted")
        .otherwise("updated")
    )
    return (
        store.read(OFFICER_TOTALS_TABLE)
        .withColumn("action", action)
        .drop("merged_count")
    )


def merge_vehicle_owners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each stored vehicle's owner from its latest registration, and report what changed.

    Only vehicles whose owner changed are upserted. Vehicles with no registration keep their
    current owner.
    """
    source = DataFolder(spark, data_dir)
    store = open_working_copy(source, output_dir, "vehicle")
    vehicle_df = store.read("vehicle").withColumnRenamed(
        "owner_id", "previous_owner_id"
    )
    latest_df = get_latest_registrations(
        OverlaySource(store, source).read("registration"), "owner_id", "plate"
    )
    action = (
        when(isnull("owner_id"), "unregistered")
        .when(col("owner_id") == col("previous_owner_id"), "unchanged")
        .otherwise("updated")
    )
    merged_df = materialize(
        vehicle_df.join(latest_df, "vin", "left").withColumns(
            {"action": action, "owner_id": coalesce("owner_id", "previous_owner_id")}
        )
    )
    updated_df = merged_df.where(col("action") == "updated").select(VEHICLE.columns)
    store.commit({"vehicle": Upsert(updated_df, ["vin"])})
    return merged_df.select("vin", "owner_id", "previous_owner_id", "plate", "action")


def thefts_by_officer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Read all thefts from the table bucketed by officer, refreshing it if needed.

    If the store at `output_dir` has its own `theft` table (e.g. after a load), that table is
    bucketed, and later changes to it propagate to the layout. If `data_dir` is such a store and
    neither `output_dir` nor `buckets` is set, its existing layout is used as is.
    """
    return _ensure_officer_layout(
        DataFolder(spark, data_dir), output_dir, buckets
    ).read()


def officer_stats_from_layout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Build the officer report from the thefts bucketed by officer, without reshuffling them.

    Uses the same bucketed table as `thefts_by_officer`. If `theft` is unchanged, a run reads none
    of its rows and writes nothing.
    """
    source = DataFolder(spark, data_dir)
    bucketed_thefts = _ensure_officer_layout(source, output_dir, buckets)
    return layout.build_officer_report(
        bucketed_thefts,
        OverlaySource(Store(spark, bucketed_thefts.root), source).read("person"),
    )


def current_officer_thefts(
    spark: SparkSession,
    data_dir: str,
    officer_id: str = "7909264413",
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh the bucketed theft table from the feed, and return one officer's reports.

    The three steps share only the store directory, and each skips work that is already done. The
    second is the regular load of the store's `theft` table, so it may have run before.
    """
    source = DataFolder(spark, data_dir)
    root = open_working_copy(source, output_dir, THEFT.name).root
    layout.ensure_layout(Store(spark, root), source)
    load_feed(Store(spark, root), source, THEFT)
    return layout.open_layout(Store(spark, root)).rows_of(officer_id)


def _ensure_officer_layout(
    source: DataFolder, output_dir: str | None, buckets: int | None
) -> BucketedTable:
    source_store = Store(source.spark, source.path)
    if (
        THEFT.name in source_store
        and THEFT.name in source_store.layouts
        and not (output_dir or buckets)
    ):
        return layout.open_layout(source_store)
    return layout.ensure_layout(
        open_output_store(source.spark, output_dir), source, buckets
    )


def _load_thefts_after_snapshot(source: DataFolder, output_dir: str | None) -> Store:
    store = open_working_copy(source, output_dir, "theft")
    if SNAPSHOT_TABLE not in store:
        store.commit(take_snapshot(store.read("theft")))
    load_feed(store, source, THEFT)
    return store
