"""Load people, vehicles, registrations and thefts with row-by-row insert semantics.

Loaders return changes for the caller to commit, so that a stream or a longer job can record its
own progress in the same commit:

    store.commit(admit_thefts(store, theft_feed))
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from roadledger.operators.claims import resolve_key_conflicts
from roadledger.operators.frames import union_all
from roadledger.operators.identity import assign_ids
from roadledger.registry.intake import (
    ACCEPTED,
    record_outcomes,
    assign_outcomes,
    build_numbered_receipts,
    receipt_table,
    build_receipts,
    take_in,
    without_receipt,
)
from roadledger.registry.penalties import SCORE_TABLE, add_people_to_scores
from roadledger.registry.validation import cast_feed_columns, screen, sound_rows
from roadledger.runtime.scratch import materialize, scratch_scope
from roadledger.schema import (
    BAN,
    PERSON,
    PERSON_FEED,
    REGISTRATION,
    THEFT,
    VEHICLE,
    VEHICLE_FEED,
    Table,
)
from roadledger.sources.store import Append, Changes, Replace, Store
from roadledger.sources.tables import OverlaySource, TableSource

DUPLICATE = "duplicate"
DUPLICATE_ID = "duplicate_id"
DUPLICATE_BADGE = "duplicate_badge"

# Tracks the source feed row for each VIN that a stream has inserted and may still replace.
VEHICLE_ORIGIN_TABLE = "vehicle_origin"

# Receipt columns per table, as (columns passed through as received, columns cast to their type).
_RECEIPT_COLUMNS = {
    REGISTRATION: (["plate"], ["registration_date"]),
    THEFT: ([], ["theft_date", "damage"]),
    BAN: ([], []),
}


def normalize_outcome() -> Column:
    """Return a receipt's `outcome`, mapping all duplicate-key outcomes to `duplicate`."""
    outcome = col("outcome")
    return (
        when(outcome.startswith(DUPLICATE), DUPLICATE)
        .otherwise(outcome)
        .alias("outcome")
    )


def load_feed(store: Store, source: TableSource, table: Table) -> None:
    """Ingest and commit the table's feed. Parent tables not in the store are read from `source`.

    Nothing is written if every row has already been ingested.
    """
    with scratch_scope():
        if changes := admit_feed(store, source, table):
            store.commit(changes)


def admit_feed(store: Store, source: TableSource, table: Table) -> Changes:
    """Build the changes that `load_feed` commits."""
    feed = table.feed()
    parents = OverlaySource(store, source)
    feed_df = source.read(feed.name)
    if (
        receipt_table(feed) in store
        and without_receipt(store, feed_df.select("seq"), feed).isEmpty()
    ):
        return {}
    loader = {
        PERSON: admit_people,
        VEHICLE: partial(admit_vehicles, parents=parents),
        REGISTRATION: partial(admit_registrations, parents=parents),
        THEFT: partial(admit_thefts, parents=parents),
    }[table]
    return loader(store, feed_df)


def admit_people(store: Store, rows: DataFrame) -> Changes:
    """Insert valid people unless a stored or earlier accepted row has their birth number or badge."""
    return accept_people(store, take_in(store, rows, PERSON_FEED, store))


def accept_people(store: Store, validated_df: DataFrame) -> Changes:
    """Like `admit_people`, but for rows that are already validated and materialized."""
    valid_df = sound_rows(validated_df, PERSON_FEED)
    keys = ["person_id", "badge_number"]
    # Join on hashes to find stored people who conflict on either key in a single scan.
    hashes = (when(isnotnull(key), xxhash64(key)) for key in keys)
    key_hash = explode(array_compact(array(*hashes))).alias("mark")
    hashed_df = store.read(PERSON.name).select(*keys, key_hash)
    existing_df = materialize(
        hashed_df.join(valid_df.select(key_hash).distinct(), "mark", "left_semi")
        .select(keys)
        .distinct()
    )
    inserts_df = resolve_key_conflicts(valid_df, existing_df, "seq", *keys)

    used_ids_df = union_all(
        [
            existing_df.select("person_id", lit(True).alias("_stored")),
            inserts_df.select("person_id", col("seq").alias("_won_at")),
        ]
    )
    is_duplicate_id = col("_stored") | (col("_won_at") < col("seq"))
    is_rejected = ~col("_won_at").eqNullSafe(col("seq"))
    rejection = when(is_duplicate_id, DUPLICATE_ID).when(is_rejected, DUPLICATE_BADGE)
    rejections_df = valid_df.join(used_ids_df, "person_id", "left").select(
        "seq", rejection.alias("_refusal")
    )
    outcomes_df = assign_outcomes(
        validated_df.join(materialize(rejections_df.dropna()), "seq", "left"),
        col("_refusal"),
    )

    accepted_df = cast_feed_columns(
        outcomes_df.where(col("outcome") == ACCEPTED), PERSON_FEED
    )
    receipts_df = build_receipts(
        outcomes_df, PERSON_FEED, ["person_id"], ["birth_date", "score", "badge_number"]
    )
    changes = record_outcomes(PERSON_FEED, outcomes_df, receipts_df)
    if SCORE_TABLE in store:
        changes |= add_people_to_scores(store, accepted_df)
    return changes | {PERSON.name: Append(accepted_df.select(PERSON.columns))}


def deduplicate_by_vin(vehicles_df: DataFrame) -> DataFrame:
    """Keep the row with the lowest `seq` for each VIN."""
    first_row = min_by(struct(*vehicles_df.drop("vin").columns), "seq").alias("first")
    return vehicles_df.groupBy("vin").agg(first_row).select("vin", "first.*")


def admit_vehicles(
    store: Store, rows: DataFrame, parents: TableSource | None = None
) -> Changes:
    """Insert the first valid row for each VIN that isn't stored yet."""
    return accept_vehicles(store, take_in(store, rows, VEHICLE_FEED, parents))


def accept_vehicles(store: Store, validated_df: DataFrame) -> Changes:
    """Like `admit_vehicles`, but for rows that are already validated and materialized."""
    deduplicated_df = deduplicate_by_vin(sound_rows(validated_df, VEHICLE_FEED))
    existing_df = store.read(VEHICLE.name, matching=deduplicated_df.select("vin"))
    inserts_df = materialize(deduplicated_df.join(existing_df, "vin", "left_anti"))

    flagged_df = validated_df.join(
        inserts_df.select("seq", lit(True).alias("_won")), "seq", "left"
    )
    outcomes_df = assign_outcomes(flagged_df, when(isnull("_won"), DUPLICATE))
    changes = record_outcomes(
        VEHICLE_FEED, outcomes_df, build_vehicle_receipts(outcomes_df)
    )
    return changes | {VEHICLE.name: Append(inserts_df.select(VEHICLE.columns))}


def build_vehicle_receipts(outcomes_df: DataFrame) -> DataFrame:
    """Build receipts from vehicle row outcomes. Shared by batch and streaming loads."""
    return build_receipts(
        outcomes_df, VEHICLE_FEED, ["vin", "owner_id"], ["production_year"]
    )


def admit_registrations(
    store: Store, rows: DataFrame, parents: TableSource | None = None
) -> Changes:
    """Append valid registrations, assigning ids in arrival order after the last stored id."""
    validated_df = take_in(store, rows, REGISTRATION.feed(), parents)
    return accept_events(validated_df, REGISTRATION, store.last_id(REGISTRATION.name))


def admit_thefts(
    store: Store, rows: DataFrame, parents: TableSource | None = None
) -> Changes:
    """Append valid theft reports, assigning ids in arrival order after the last stored id."""
    validated_df = take_in(store, rows, THEFT.feed(), parents)
    return accept_events(validated_df, THEFT, store.last_id(THEFT.name))


def replace_events(rows: DataFrame, table: Table, parents: TableSource) -> Changes:
    """Overwrite the table with the valid rows, assigning ids from 1.

    The feed's receipt and quarantine tables are overwritten too.
    """
    changes = accept_events(
        materialize(screen(rows, table.feed(), parents)), table, last_id=0
    )
    return {name: Replace(change.rows) for name, change in changes.items()}


def accept_events(validated_df: DataFrame, table: Table, last_id: int) -> Changes:
    """Assign ids to registrations, thefts or manual bans that passed validation and append them."""
    feed, (passthrough_cols, typed_cols) = table.feed(), _RECEIPT_COLUMNS[table]
    accepted_df = assign_ids(
        sound_rows(validated_df, feed), "seq", {table.key: last_id}
    )

    outcomes_df = assign_outcomes(validated_df)
    receipts_df = build_numbered_receipts(
        outcomes_df, accepted_df, [table.key, *typed_cols], passthrough_cols
    )
    return record_outcomes(feed, outcomes_df, receipts_df) | {
        table.name: Append(accepted_df.select(table.columns))
    }
