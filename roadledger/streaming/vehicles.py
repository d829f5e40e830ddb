"""Stream raw inserts into the vehicle table, deduplicating by VIN."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from roadledger.operators.frames import union_all
from roadledger.registry.intake import (
    record_outcomes,
    assign_outcomes,
    receipt_table,
    take_in,
)
from roadledger.registry.loaders import (
    DUPLICATE,
    VEHICLE_ORIGIN_TABLE,
    deduplicate_by_vin,
    build_vehicle_receipts,
)
from roadledger.registry.validation import VALID, cast_feed_columns
from roadledger.runtime.scratch import materialize
from roadledger.schema import VEHICLE, VEHICLE_FEED
from roadledger.sources.store import Changes, Store, Upsert
from roadledger.sources.tables import TableSource
from roadledger.streaming.sink import write_stream_to_store


def merge_vehicles(
    feed: DataFrame, store: Store, parents: TableSource | None = None, **trigger: Any
) -> StreamingQuery:
    """Upsert valid feed rows, which may arrive in any order, into the store's `vehicle` table.

    The row with the lowest `seq` is kept for each VIN, so a late row can replace one the stream
    already wrote. The replaced row's receipt changes to `duplicate`, and it is quarantined like any
    other duplicate. Vehicles written by other means, such as a batch load, are never updated.
    """
    feed_schema = VEHICLE_FEED.schema

    def build_changes(batch: DataFrame) -> Changes:
        validated = take_in(store, batch, VEHICLE_FEED, parents)
        deduplicated = deduplicate_by_vin(
            validated.where(col("outcome") == VALID).select(feed_schema.names)
        )
        vins = deduplicated.select("vin")
        stored = store.read(VEHICLE.name, vins).select(
            "vin", lit(True).alias("_stored")
        )
        origins = store.read_or_empty(VEHICLE_ORIGIN_TABLE, feed_schema, vins)
        upserts = materialize(
            deduplicated.join(stored, "vin", "left")
            .join(origins.select("vin", struct("*").alias("_holder")), "vin", "left")
            .where(isnull("_stored") | (col("seq") < col("_holder.seq")))
        )
        superseded = upserts.where("_stored").select(
            "_holder.*", lit(VALID).alias("outcome")
        )
        accepted_seqs = upserts.select("seq", lit(True).alias("_won"))
        flagged = union_all([validated.join(accepted_seqs, "seq", "left"), superseded])
        outcomes = assign_outcomes(flagged, when(isnull("_won"), DUPLICATE))
        receipts = build_vehicle_receipts(outcomes)
        return record_outcomes(VEHICLE_FEED, outcomes, receipts) | {
            receipt_table(VEHICLE_FEED): Upsert(receipts, ["seq"]),
            VEHICLE.name: Upsert(
                cast_feed_columns(upserts, VEHICLE_FEED).select(VEHICLE.columns),
                ["vin"],
            ),
            VEHICLE_ORIGIN_TABLE: Upsert(upserts.select(feed_schema.names), ["vin"]),
        }

    return write_stream_to_store(feed, store, "vehicle_intake", build_changes, trigger)


def read_added_vehicles(store: Store) -> DataFrame:
    """Return the vehicles added by the stream, each with the `seq` of its accepted feed row."""
    origins = store.read_or_empty(VEHICLE_ORIGIN_TABLE, VEHICLE_FEED.schema)
    return origins.select("vin", "seq").join(store.read(VEHICLE.name), "vin")
