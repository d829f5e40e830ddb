"""Compute penalty scores and the bans they trigger.

Fines are applied in arrival order, not date order. Points don't expire and bans don't reset them.
`person.score` is the opening score and is never updated. Current scores are derived from it, so a
rerun can't double-count a fine. A null opening score stays null and never triggers a ban.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when, zeroifnull

from roadledger.operators.frames import apply_deltas, union_all
from roadledger.operators.ordered import (
    WindowMeasure,
    OrderedGroups,
    preceding_max,
    running_total,
    group_aggregate,
)
from roadledger.runtime.scratch import materialize
from roadledger.schema import AUTOMATIC_BAN_REASON, BAN_THRESHOLD


@dataclass(frozen=True)
class LedgerResult:
    """Scores, bans and unmatched points derived from a table of fines.

    Attributes:
        scores: Same as the output of `current_scores`.
        bans: Same as the output of `automatic_bans`.
        unclaimed: Total `points` for each `driver_id` with no matching person.
    """

    scores: DataFrame
    bans: DataFrame
    unclaimed: DataFrame


def current_scores(person_df: DataFrame, fine_df: DataFrame) -> DataFrame:
    """Return each person's opening score plus all their fine points, as (`person_id`, `score`)."""
    points_df = fine_df.select(
        col("driver_id").alias("person_id"), col("points").alias("score")
    )
    return apply_deltas(
        person_df.select("person_id", "score"), points_df, "person_id", "score"
    )


def with_running_score(
    person_df: DataFrame, fine_df: DataFrame, arrival: str = "fine_id"
) -> DataFrame:
    """Return the fines of known drivers with `opening_score` and the running `score_after`.

    The opening score is added as the first entry in each driver's ledger, so the lookup and the
    running total share a single shuffle.

    Args:
        person_df: Opening scores, as `person_id` and `score`.
        arrival: The column of `fine_df` to order by. Must be unique and non-null.
    """
    entries_df = _build_ledger_entries(person_df, fine_df, arrival)
    return entries_df.where("_opened").select(
        *fine_df.columns, "opening_score", "score_after"
    )


def causes_ban(threshold: int = BAN_THRESHOLD) -> Column:
    """Return whether a fine's `score_after` triggers a ban, regardless of earlier bans."""
    return coalesce(col("score_after") > threshold, lit(False))


def automatic_ban_columns() -> list[Column]:
    """Return the columns of a fine's automatic ban, which lasts as long as the points are valid."""
    return [
        col("driver_id"),
        col("officer_id"),
        lit(AUTOMATIC_BAN_REASON).alias("reason"),
        col("points_validity").alias("duration"),
        col("fine_date").alias("ban_date"),
    ]


def automatic_bans(
    person_df: DataFrame, fine_df: DataFrame, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Return one ban, with `fine_id`, for each fine that leaves the score above the threshold."""
    scored_df = with_running_score(person_df, fine_df)
    return scored_df.where(causes_ban(threshold)).select(
        "fine_id", *automatic_ban_columns()
    )


def all_bans(person_df: DataFrame, fine_df: DataFrame, ban_df: DataFrame) -> DataFrame:
    """Return the union of manual and automatic bans, without ids."""
    return ban_df.drop("ban_id").unionByName(
        automatic_bans(person_df, fine_df).drop("fine_id")
    )


def compute_scores_and_bans(
    person_df: DataFrame, fine_df: DataFrame, threshold: int = BAN_THRESHOLD
) -> LedgerResult:
    """Compute scores and bans in a single pass over the ledger, for jobs that need both.

    Each driver's closing score is stored on their opening entry. Fines are materialized only if
    they trigger a ban or reference an unknown driver.
    """
    entries_df = _build_ledger_entries(
        person_df, fine_df, "fine_id", _total=group_aggregate(F.sum, col("points"))
    )
    ban = when(
        causes_ban(threshold), struct("fine_id", *automatic_ban_columns())
    ).alias("ban")
    closing_score = (col("_score") + zeroifnull("_total")).alias("score")
    relevant_df = entries_df.where(causes_ban(threshold) | isnull("_opened"))
    results_df = materialize(
        relevant_df.select(
            "driver_id", "points", "_opens", "_opened", closing_score, ban
        )
    )
    unmatched_df = results_df.where(isnull("_opens") & isnull("_opened"))
    return LedgerResult(
        scores=results_df.where("_opens").select(
            col("driver_id").alias("person_id"), "score"
        ),
        bans=results_df.where("_opened").select("ban.*"),
        unclaimed=unmatched_df.groupBy("driver_id").agg(
            F.sum("points").alias("points")
        ),
    )


def _build_ledger_entries(
    person_df: DataFrame,
    fine_df: DataFrame,
    arrival: str,
    **extra_measures: WindowMeasure,
) -> DataFrame:
    """Build each driver's ledger: an opening entry flagged `_opens`, then fines flagged `_opened`."""
    opening_df = person_df.select("person_id", "score", lit(True)).toDF(
        "driver_id", "_score", "_opens"
    )
    entries = OrderedGroups.of(
        union_all([fine_df, opening_df]), ["driver_id"], [arrival]
    ).annotate(
        _opened=preceding_max(col("_opens")),
        opening_score=preceding_max(col("_score")),
        _points=running_total(col("points")),
        **extra_measures,
    )
    return entries.rows.withColumn("score_after", col("opening_score") + col("_points"))
