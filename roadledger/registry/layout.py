"""The officer index: thefts bucketed by officer and kept in sync with their source table.

A store updates the bucketed layout of its own `theft` table on every load, stream and rebuild (see
`Store.commit`). A store without that table can hold a bucketed copy of an external `theft` table.
In that case it records the version of the source files and refreshes the copy when they change.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from roadledger.registry.reports import theft_aggregates, with_officer_names
from roadledger.runtime.session import shuffle_partitions
from roadledger.schema import THEFT
from roadledger.sources.bucketed import BucketedTable, BucketLayout
from roadledger.sources.store import Store
from roadledger.sources.tables import DataFolder


def open_layout(store: Store) -> BucketedTable:
    """Open the existing bucketed table. Requires only the store's directory and writes nothing."""
    if THEFT.name not in store.layouts:
        raise KeyError(
            f"the thefts in the store at {store.root} aren't organised by officer"
        )
    return BucketedTable(store.spark, store.root, THEFT.name, store.layouts[THEFT.name])


def ensure_layout(
    store: Store, source: DataFolder, num_buckets: int | None = None
) -> BucketedTable:
    """Bucket the store's `theft` table or, if it has none, the source's current version.

    Nothing is written if the layout is up to date, unless a different `num_buckets` is requested.
    """
    layout = stored_layout = store.layouts.get(THEFT.name)
    if not stored_layout or num_buckets not in (None, stored_layout.buckets):
        layout = BucketLayout(
            "officer_id", num_buckets or shuffle_partitions(store.spark)
        )
    if THEFT.name not in store:
        readers_by_version = {
            source.version_of(THEFT.name): partial(source.read, THEFT.name)
        }
        layout = BucketedTable(store.spark, store.root, THEFT.name, layout).follow(
            readers_by_version
        )
    if layout != stored_layout:
        store.commit({}, layouts={THEFT.name: layout})
    return open_layout(store)


def build_officer_report(thefts: BucketedTable, person_df: DataFrame) -> DataFrame:
    """Return each officer's theft count and mean damage without reshuffling the thefts."""
    return with_officer_names(person_df, thefts.aggregate(*theft_aggregates()))
