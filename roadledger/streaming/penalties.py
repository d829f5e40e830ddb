"""Streaming jobs that update driver scores and issue bans from incoming fines."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when
from pyspark.sql.streaming import StreamingQuery

from roadledger.registry import ledger
from roadledger.runtime.scratch import materialize_with_metric
from roadledger.schema import BAN_THRESHOLD
from roadledger.sources.keyed import (
    KEY_HASH,
    KeyedLookupTable,
    prune_by_key_hash,
    with_key_hash,
)
from roadledger.sources.store import Append, Changes, Store, Upsert
from roadledger.streaming.sink import write_stream_to_store

FINED_DRIVERS_TABLE = "fined_driver_score"
ISSUED_BANS_TABLE = "issued_ban"

_STATE_TABLE = "issued_ban_state"
_STATE_SCHEMA = f"person_id string, points long, last_fine_id long, {KEY_HASH} long"


class OutOfOrderFineError(ValueError):
    """Raised when a fine arrives after a later fine for the same driver was already applied."""


def keep_driver_scores(
    fines: DataFrame, person: DataFrame, store: Store, **trigger: Any
) -> StreamingQuery:
    """Maintain the fine count and score of each fined driver. Fines may arrive in any order."""
    totals = fines.groupBy(col("driver_id").alias("person_id")).agg(
        count("*").alias("fines"), F.sum("points").alias("points")
    )

    def build_changes(updated_totals: DataFrame) -> Changes:
        score = (col("score") + col("points")).alias("score")
        driver_scores = updated_totals.join(person, "person_id").select(
            "person_id", "fines", score
        )
        return {FINED_DRIVERS_TABLE: Upsert(driver_scores, ["person_id"])}

    return write_stream_to_store(
        totals, store, FINED_DRIVERS_TABLE, build_changes, trigger
    )


def issue_bans(
    fines: DataFrame,
    person: DataFrame,
    store: Store,
    threshold: int = BAN_THRESHOLD,
    **trigger: Any,
) -> StreamingQuery:
    """Append a ban for every incoming fine that leaves its driver's score above the threshold.

    Each driver's `fine_id` must increase across batches. Otherwise the query fails with
    `OutOfOrderFineError` rather than issue an incorrect ban. Running point totals are kept in a
    table instead of keyed state, which would send all of a fleet keeper's fines to a single task.
    """
    initial_scores = KeyedLookupTable(
        person.select("person_id", "score"), "person_id", lazy=True
    )

    def build_changes(batch: DataFrame) -> Changes:
        batch_totals = batch.groupBy(col("driver_id").alias("person_id")).agg(
            F.sum("points").alias("new_points"),
            F.min("fine_id").alias("first_id"),
            F.max("fine_id").alias("last_id"),
        )
        stored_state = store.read_or_empty(
            _STATE_TABLE, _STATE_SCHEMA, batch_totals.select("person_id")
        )
        pruned_state = prune_by_key_hash(stored_state, batch, "driver_id").drop(
            KEY_HASH
        )
        matched_drivers = batch_totals.join(
            initial_scores.near(batch_totals), "person_id"
        )
        drivers, late_fine_id = materialize_with_metric(
            matched_drivers.join(pruned_state, "person_id", "left").fillna(
                {"points": 0}
            ),
            F.min(when(col("first_id") <= col("last_fine_id"), col("first_id"))),
        )
        if late_fine_id is not None:
            raise OutOfOrderFineError(
                f"fine {late_fine_id} is not above its driver's last applied fine"
            )

        prior_scores = drivers.withColumn("score", col("score") + col("points"))
        triggering_fines = ledger.with_running_score(prior_scores, batch).where(
            ledger.causes_ban(threshold)
        )
        new_state = drivers.select(
            "person_id",
            (col("points") + col("new_points")).alias("points"),
            col("last_id").alias("last_fine_id"),
        )
        bans = triggering_fines.select(
            "fine_id", *ledger.automatic_ban_columns(), "score_after"
        )
        hashed_state = with_key_hash(new_state, "person_id")
        state_upsert = Upsert(hashed_state, [KEY_HASH, "person_id"], sorted_by=KEY_HASH)
        return {ISSUED_BANS_TABLE: Append(bans), _STATE_TABLE: state_upsert}

    return write_stream_to_store(
        fines, store, ISSUED_BANS_TABLE, build_changes, trigger
    )
