"""Import typed batches and delimited files into a store without full insert validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from roadledger.operators.frames import concat_matching_names, create_empty_df
from roadledger.registry.intake import quarantine_table, receipt_table
from roadledger.registry.loaders import VEHICLE_ORIGIN_TABLE
from roadledger.registry.penalties import SCORE_TABLE, UNCLAIMED_TABLE
from roadledger.registry.quarantine import released_table
from roadledger.registry.validation import (
    conform_to_schema,
    cast_failed,
    cast_feed_columns,
)
from roadledger.schema import BAN, BAN_CAUSE, FEEDS, FINE, TABLES, TEXT, Feed, Table
from roadledger.sources.delimited import read_delimited
from roadledger.sources.store import Append, Changes, Drop, Replace, Store


def drop_loader_state() -> Changes:
    """Return changes that drop the loaders' auxiliary tables, for a reset of the core tables."""
    feeds = (*FEEDS, BAN.feed())
    name_fns = (receipt_table, quarantine_table, released_table)
    derived_tables = (
        SCORE_TABLE,
        UNCLAIMED_TABLE,
        BAN_CAUSE.name,
        VEHICLE_ORIGIN_TABLE,
    )
    return dict.fromkeys(
        (*(name_fn(feed) for feed in feeds for name_fn in name_fns), *derived_tables),
        Drop(),
    )


def create_tables(store: Store) -> None:
    """Create or truncate all six tables in one commit."""
    empty_tables = {
        table.name: Replace(create_empty_df(store.spark, table.schema))
        for table in TABLES
    }
    store.commit(drop_loader_state() | empty_tables)


def reset_table(store: Store, table: Table) -> None:
    """Create or truncate the table, using its declared schema."""
    store.commit(
        {table.name: Replace(create_empty_df(store.spark, table.schema))}
        | _drop_stale_tables(table)
    )


def append_batches(store: Store, table: Table, batches: Iterable[DataFrame]) -> None:
    """Append batches in order, by column name. Missing columns get their default or null."""
    for batch in batches:
        store.commit(
            {table.name: Append(conform_to_schema(batch, table))}
            | _drop_stale_tables(table)
        )


def import_delimited(
    store: Store, feed: Feed, path: str, line_end: str = "\n"
) -> DataFrame:
    """Import a directory of delimited feed files into `<feed>_import` and return that table.

    No rows are dropped. A value that fails to cast becomes null and flags its row as `malformed`.
    The raw row is also written to `<feed>_import_quarantine` with the names of the failed columns.
    """
    cast_failures = {
        field.name: cast_failed(field) for field in feed.fields if field.type != TEXT
    }
    failed_columns = concat_matching_names({"seq": isnull("seq")} | cast_failures)
    raw_df = read_delimited(store.spark, feed, path, line_end).withColumn(
        "failed_columns", failed_columns
    )
    is_malformed = col("failed_columns") != ""
    typed_df = cast_feed_columns(raw_df, feed).select(
        "seq", *feed.columns, is_malformed.alias("malformed")
    )
    name = f"{feed.name}_import"
    store.commit(
        {
            name: Replace(typed_df),
            f"{name}_quarantine": Replace(raw_df.where(is_malformed)),
        }
    )
    return store.read(name)


def _drop_stale_tables(table: Table) -> Changes:
    return {UNCLAIMED_TABLE: Drop()} if table is FINE else {}
