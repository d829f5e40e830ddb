"""Streaming jobs that update theft statistics and raise stolen-plate alerts."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, isnull
from pyspark.sql.streaming import StreamingQuery

from roadledger.functions.ratios import percentage, ratio, decimal_sum
from roadledger.operators.frames import union_all
from roadledger.operators.skew import fan_out_join
from roadledger.registry.plates import REGISTRATION_ORDER, join_registration_at_theft
from roadledger.registry.reports import recovery_counts, still_missing
from roadledger.runtime.scratch import materialize
from roadledger.sources.keyed import (
    KEY_HASH,
    KeyedLookupTable,
    prune_by_key_hash,
    prune_by_values,
    with_key_hash,
)
from roadledger.sources.store import Append, Changes, Store, Upsert
from roadledger.streaming.sink import write_stream_to_store

THEFT_STATS_TABLE = "live_theft_stats"
ALERTS_TABLE = "stolen_plate_alert"

_SIGHTINGS_TABLE = "plate_sighting"
_WANTED_TABLE = "wanted_plate"


def keep_theft_stats(
    thefts: DataFrame, person: DataFrame, store: Store, **trigger: Any
) -> StreamingQuery:
    """Maintain the theft count, mean damage and recovery rate for each recording officer."""
    totals = thefts.groupBy(col("officer_id").alias("person_id")).agg(
        *recovery_counts(), decimal_sum(col("damage")).alias("damage")
    )

    def build_changes(updated_totals: DataFrame) -> Changes:
        theft_count = col("total")
        stats = updated_totals.join(person.select("person_id"), "person_id").select(
            "person_id",
            theft_count.alias("theft_count"),
            "recovered",
            ratio(col("damage"), theft_count).alias("avg_damage"),
            percentage(col("recovered"), theft_count).alias("percentage"),
        )
        return {THEFT_STATS_TABLE: Upsert(stats, ["person_id"])}

    return write_stream_to_store(
        totals, store, THEFT_STATS_TABLE, build_changes, trigger
    )


def alert_stolen_plates(
    requests: DataFrame,
    thefts: DataFrame,
    registration: DataFrame,
    store: Store,
    **trigger: Any,
) -> StreamingQuery:
    """Append an alert for each lookup of a stolen plate on or after the theft date.

    An unsolved theft is matched on the plate its vehicle had on the theft date. Plates ever
    assigned to multiple vehicles raise no alert. Either row may arrive first, with unbounded delay,
    so both sides are persisted. They are stored in tables so Spark can split a hot plate across
    tasks, which it can't do with stream-stream join state. Those tables and the plate history are
    clustered by key, so a batch reads about one page for each of its keys: the stored thefts for
    its requested plates, and the stored sightings for its newly reported plates.
    """
    by_plate = registration.where(col("plate") != "").groupBy("plate")
    flagged_plates = by_plate.agg((F.min("vin") == F.max("vin")).alias("sure"))
    unambiguous_plates = KeyedLookupTable(
        flagged_plates.where("sure").select("plate"), "plate"
    )
    plate_history = KeyedLookupTable(
        registration.select("vin", "plate", *REGISTRATION_ORDER), "vin", lazy=True
    )

    seen_on = col("requested_at").cast("date").alias("seen_on")
    lookups = requests.select("request_id", "officer_id", "plate", seen_on).dropna(
        subset="seen_on"
    )
    lookups = lookups.where(col("plate") != "")
    open_thefts = still_missing(thefts).select("theft_id", "vin", "theft_date")

    def build_changes(batch: DataFrame) -> Changes:
        new_thefts = batch.where(isnotnull("theft_id")).select(open_thefts.columns)
        theft_plates = join_registration_at_theft(
            new_thefts, materialize(plate_history.matching(new_thefts)), "plate"
        )
        theft_plates = materialize(theft_plates.dropna(subset="plate"))
        unambiguous_thefts = theft_plates.join(
            unambiguous_plates.near(theft_plates), "plate", "left_semi"
        )
        new_lookups = batch.where(isnull("theft_id")).select(lookups.columns)
        new_events = materialize(
            with_key_hash(
                union_all([new_lookups, unambiguous_thefts]).distinct(), "plate"
            )
        )

        def split_events(
            df: DataFrame, *extra_columns: str
        ) -> tuple[DataFrame, DataFrame]:
            sightings = df.where(isnull("theft_id")).select(
                *lookups.columns, *extra_columns
            )
            return sightings, df.where(isnotnull("theft_id")).select(
                *theft_plates.columns, *extra_columns
            )

        def read_matching_state(
            table: str, template: DataFrame, join_keys: DataFrame
        ) -> DataFrame:
            pruned = prune_by_key_hash(
                store.read_or_empty(table, template.schema), join_keys, "plate"
            )
            return pruned.join(
                join_keys.select("plate").distinct(), "plate", "left_semi"
            )

        sightings, wanted_plates = split_events(new_events, KEY_HASH)
        stored_sightings = read_matching_state(
            _SIGHTINGS_TABLE, sightings, wanted_plates
        )
        stored_wanted_plates = read_matching_state(
            _WANTED_TABLE, wanted_plates, sightings
        )
        candidates = materialize(
            union_all([new_events, stored_sightings, stored_wanted_plates]).distinct()
        )
        # Upserts deduplicate redeliveries and compact a table to a few folders of increasing size.
        return {
            ALERTS_TABLE: Append(
                _find_new_alerts(store, *split_events(candidates)),
                sorted_by="request_id",
            ),
            _SIGHTINGS_TABLE: Upsert(
                sightings, [KEY_HASH, "request_id"], sorted_by=KEY_HASH
            ),
            _WANTED_TABLE: Upsert(
                wanted_plates, [KEY_HASH, "theft_id"], sorted_by=KEY_HASH
            ),
        }

    return write_stream_to_store(
        union_all([lookups, open_thefts]), store, ALERTS_TABLE, build_changes, trigger
    )


def _find_new_alerts(
    store: Store, sightings: DataFrame, wanted_plates: DataFrame
) -> DataFrame:
    days_since_theft = datediff("seen_on", "theft_date").alias("days_since_theft")
    matches = fan_out_join(sightings, wanted_plates, "plate").where(
        col("seen_on") >= col("theft_date")
    )
    alerts = materialize(
        matches.select(
            "request_id", "theft_id", "plate", "vin", "officer_id", days_since_theft
        )
    )
    stored_alerts = prune_by_values(
        store.read_or_empty(ALERTS_TABLE, alerts.schema), alerts, "request_id"
    )
    return alerts.join(stored_alerts, ["request_id", "theft_id"], "left_anti")
