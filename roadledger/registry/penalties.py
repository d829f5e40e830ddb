"""Apply new fines and manual bans to the fine, score and ban tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnull, lit, when, zeroifnull

from roadledger.operators.identity import assign_ids
from roadledger.registry import intake, ledger
from roadledger.registry.reports import distinct_person_ids
from roadledger.registry.validation import screen, sound_rows
from roadledger.runtime.scratch import materialize
from roadledger.schema import (
    AUTOMATIC_BAN_REASON,
    BAN,
    BAN_CAUSE,
    BAN_THRESHOLD,
    FINE,
    FINE_KIND,
    PENALTY_FEED,
    PERSON,
)
from roadledger.sources.store import Append, Changes, Replace, Store, Upsert
from roadledger.sources.tables import TableSource

# One row per person: their current `score`, the running feed counts `new_fines` and `new_bans`, and
# the `last_seq` high-water mark. This state lets a batch avoid rescanning historical fines.
SCORE_TABLE = "score"

# Points from stored fines whose driver wasn't in `person` when scores were initialized. They are
# credited once that person is inserted. New fines require a known driver, so these never change.
UNCLAIMED_TABLE = "unclaimed_points"


def init_scores(person: DataFrame, fine: DataFrame) -> Changes:
    """Initialize the score table from stored people and fines. Later loads skip those fines."""
    points = materialize(fine.groupBy("driver_id").agg(F.sum("points").alias("points")))
    unclaimed = points.join(person, col("driver_id") == col("person_id"), "left_anti")
    scores = build_initial_score_rows(person, points)
    return {SCORE_TABLE: Replace(scores), UNCLAIMED_TABLE: Replace(unclaimed)}


def add_people_to_scores(store: Store, person: DataFrame) -> Changes:
    """Upsert new people into the score table, including points from any pre-existing fines."""
    scores = build_initial_score_rows(person, _get_unclaimed_points(store, store))
    return {SCORE_TABLE: Upsert(scores, ["person_id"])}


def apply_stored_fines(store: Store, threshold: int = BAN_THRESHOLD) -> Changes:
    """Initialize scores and backfill bans for stored fines, with IDs in order. Run only once."""
    result = ledger.compute_scores_and_bans(
        store.read(PERSON.name), store.read(FINE.name), threshold
    )
    bans_with_ids = assign_ids(
        result.bans, FINE.key, {BAN.key: store.last_id(BAN.name)}
    )
    return {
        SCORE_TABLE: Replace(_add_initial_counters(result.scores)),
        UNCLAIMED_TABLE: Replace(result.unclaimed),
        BAN.name: Append(bans_with_ids.select(BAN.columns)),
        BAN_CAUSE.name: Append(bans_with_ids.select(BAN_CAUSE.columns)),
    }


def admit_penalties(
    store: Store,
    rows: DataFrame,
    parents: TableSource | None = None,
    threshold: int = BAN_THRESHOLD,
) -> Changes:
    """Ingest a batch of the penalty feed, in `seq` order, after all earlier batches.

    Rows are validated first, so a rejected fine adds no points and no ban. Manual and automatic
    bans share one ID sequence. The store must contain the score table; see `init_scores`.
    """
    validated = intake.take_in(store, rows, PENALTY_FEED, parents)
    return accept_penalties(store, validated, parents or store, threshold)


def accept_penalties(
    store: Store,
    validated: DataFrame,
    parents: TableSource,
    threshold: int = BAN_THRESHOLD,
) -> Changes:
    """Like `admit_penalties`, but for rows that are already validated and materialized.

    Scores and IDs are computed on four narrow columns; the text columns are joined back afterwards.
    """
    valid_rows = sound_rows(validated, PENALTY_FEED)
    scoring_columns = ["kind", "driver_id", "points"]
    scores = _get_batch_driver_scores(store, parents, valid_rows)
    with_ids = assign_ids(
        materialize(
            _apply_penalties(
                scores, valid_rows.select("seq", *scoring_columns), threshold
            ).drop(*scoring_columns)
        ),
        "seq",
        after={table.key: store.last_id(table.name) for table in (FINE, BAN)},
        only={FINE.key: col("is_fine"), BAN.key: col("is_ban")},
    )
    accepted = materialize(valid_rows.join(with_ids, "seq"))

    outcomes = intake.assign_outcomes(validated)
    receipts = intake.build_numbered_receipts(
        outcomes, accepted, ["fine_id", "score_after", "ban_id"]
    )
    return intake.record_outcomes(PENALTY_FEED, outcomes, receipts) | {
        FINE.name: Append(_build_new_fines(accepted)),
        BAN.name: Append(_build_new_bans(accepted)),
        BAN_CAUSE.name: Append(accepted.select(BAN_CAUSE.columns).dropna()),
        SCORE_TABLE: _build_score_upsert(scores, accepted),
    }


def update_scores(
    store: Store,
    rows: DataFrame,
    parents: TableSource | None = None,
    threshold: int = BAN_THRESHOLD,
) -> Changes:
    """Apply a batch of the penalty feed to the score table only, for a scores-only store.

    Batches must arrive in increasing `seq` order. Rows at or below their driver's `last_seq` have
    already been processed and are skipped, so replaying a batch is idempotent.
    """
    parents = parents or store
    typed_rows = sound_rows(screen(rows, PENALTY_FEED, parents), PENALTY_FEED)
    valid_rows = materialize(typed_rows.select("seq", "kind", "driver_id", "points"))
    scores = _get_batch_driver_scores(store, parents, valid_rows)
    high_water_marks = scores.select(col("person_id").alias("driver_id"), "last_seq")
    is_new = isnull("last_seq") | (col("seq") > col("last_seq"))
    new_rows = materialize(valid_rows.join(high_water_marks, "driver_id").where(is_new))
    return {
        SCORE_TABLE: _build_score_upsert(
            scores, _apply_penalties(scores, new_rows, threshold)
        )
    }


def bans_from_feed(store: Store) -> DataFrame:
    """Return the bans created by the feed, each with its `seq`, `origin` and `score_after`."""
    origin = when(isnull("fine_id"), "manual").otherwise("automatic").alias("origin")
    bans = store.read(intake.receipt_table(PENALTY_FEED)).join(
        store.read(BAN.name), BAN.key
    )
    return bans.select("seq", origin, *BAN.feed().columns, "score_after")


def build_initial_score_rows(person: DataFrame, fine: DataFrame) -> DataFrame:
    """Build score table rows for people with no feed activity yet."""
    return _add_initial_counters(ledger.current_scores(person, fine))


def _add_initial_counters(scores: DataFrame) -> DataFrame:
    zero = lit(0).cast("long")
    counters = {"new_fines": zero, "new_bans": zero, "last_seq": lit(None).cast("long")}
    return scores.withColumns(counters)


def _get_batch_driver_scores(
    store: Store, tables: TableSource, valid_rows: DataFrame
) -> DataFrame:
    """Return score rows for the batch's drivers, initializing any missing from the score table."""
    driver_ids = distinct_person_ids(valid_rows, "driver_id")
    drivers = driver_ids.join(
        store.read(SCORE_TABLE, matching=driver_ids), "person_id", "left"
    )
    is_missing = isnull("new_fines")
    scores = materialize(drivers)
    if scores.where(is_missing).isEmpty():
        return scores
    person = tables.read(PERSON.name).join(
        scores.where(is_missing), "person_id", "left_semi"
    )
    initial_scores = build_initial_score_rows(
        person, _get_unclaimed_points(store, tables)
    )
    return scores.where(~is_missing).unionByName(initial_scores)


def _get_unclaimed_points(store: Store, tables: TableSource) -> DataFrame:
    """Return the stored point totals, or the raw fines if they were modified outside a loader."""
    return (
        store.read(UNCLAIMED_TABLE)
        if UNCLAIMED_TABLE in store
        else tables.read(FINE.name)
    )


def _apply_penalties(
    scores: DataFrame, valid_rows: DataFrame, threshold: int
) -> DataFrame:
    """Add `is_fine`, `score_after` (fines only) and `is_ban` (manual and automatic bans)."""
    is_fine = col("kind") == FINE_KIND
    return ledger.with_running_score(scores, valid_rows, arrival="seq").withColumns(
        {
            "is_fine": is_fine,
            "is_ban": ~is_fine | ledger.causes_ban(threshold),
            "score_after": when(is_fine, col("score_after")),
        }
    )


def _build_new_fines(accepted: DataFrame) -> DataFrame:
    column_mapping = {"duration": "points_validity", "penalty_date": "fine_date"}
    return (
        accepted.where("is_fine")
        .withColumnsRenamed(column_mapping)
        .select(FINE.columns)
    )


def _build_new_bans(accepted: DataFrame) -> DataFrame:
    reason = when(col("is_fine"), AUTOMATIC_BAN_REASON).otherwise(col("reason"))
    bans = accepted.where("is_ban").withColumnRenamed("penalty_date", "ban_date")
    return bans.withColumn("reason", reason).select(BAN.columns)


def _build_score_upsert(scores: DataFrame, penalties: DataFrame) -> Upsert:
    batch_totals = penalties.groupBy(col("driver_id").alias("person_id")).agg(
        zeroifnull(F.sum("points")).alias("points"),
        count_if("is_fine").alias("fines"),
        count_if("is_ban").alias("bans"),
        F.max("seq").alias("seq"),
    )
    rows = scores.join(batch_totals, "person_id").select(
        "person_id",
        (col("score") + col("points")).alias("score"),
        (col("new_fines") + col("fines")).alias("new_fines"),
        (col("new_bans") + col("bans")).alias("new_bans"),
        greatest("last_seq", "seq").alias("last_seq"),
    )
    return Upsert(rows, ["person_id"])
