"""Penalty scores: the points ledger, automatic bans, and what-if analyses of alternative rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from roadledger.functions.dates import from_epoch_day, to_epoch_day
from roadledger.operators.frames import union_all
from roadledger.operators.ordered import OrderedGroups, running_total
from roadledger.registry import ledger
from roadledger.registry.validation import screen, sound_rows
from roadledger.runtime.scratch import materialize
from roadledger.schema import BAN_THRESHOLD, FINE, PENALTY_FEED
from roadledger.sources.tables import DataFolder, publish_table, read_table, read_tables


def driver_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each person's current score: the opening score plus the points of all their fines."""
    scores_df = ledger.current_scores(*read_tables(spark, data_dir, "person", "fine"))
    return publish_table(scores_df, output_dir, "driver_score")


def pending_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each person's score after applying the valid fines pending in the feed."""
    source = DataFolder(spark, data_dir)
    pending_df = sound_rows(
        screen(source.read("penalty_feed"), PENALTY_FEED, source), PENALTY_FEED
    )
    all_fines_df = union_all(
        df.select("driver_id", "points") for df in (source.read("fine"), pending_df)
    )
    return ledger.current_scores(source.read("person"), all_fines_df)


def running_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's running score after every fine, accumulated in arrival order."""
    scored_df = ledger.with_running_score(
        *read_tables(spark, data_dir, "person", "fine")
    )
    return scored_df.select("fine_id", "driver_id", "score_after")


def automatic_bans(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: int = BAN_THRESHOLD,
) -> DataFrame:
    """Publish a ban for every fine that leaves the driver's score above the threshold."""
    person_df, fine_df = read_tables(spark, data_dir, "person", "fine")
    return publish_table(
        ledger.automatic_bans(person_df, fine_df, threshold),
        output_dir,
        "automatic_ban",
    )


def driver_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per person: current score and vehicle, fine, manual and automatic ban counts.

    `crossing_fine_id` is the first fine that triggered a ban, and `last_ban_date` is the date of
    the latest ban of either kind.
    """
    person_df, vehicle_df, fine_df, ban_df = read_tables(
        spark, data_dir, "person", "vehicle", "fine", "ban"
    )
    person_key = col("driver_id").alias("person_id")
    triggers_ban = ledger.causes_ban()
    fine_stats_df = (
        ledger.with_running_score(person_df, fine_df)
        .groupBy(person_key)
        .agg(
            count("*").alias("fines"),
            F.sum("points").alias("points"),
            count_if(triggers_ban).alias("automatic_bans"),
            F.min(when(triggers_ban, col("fine_id"))).alias("crossing_fine_id"),
            F.max(when(triggers_ban, col("fine_date"))).alias("last_automatic"),
        )
    )
    manual_ban_stats_df = ban_df.groupBy(person_key).agg(
        count("*").alias("manual_bans"), F.max("ban_date").alias("last_manual")
    )
    vehicles_by_owner = vehicle_df.groupBy(col("owner_id").alias("person_id"))
    return (
        person_df.join(
            vehicles_by_owner.agg(count("*").alias("vehicles")), "person_id", "left"
        )
        .join(fine_stats_df, "person_id", "left")
        .join(manual_ban_stats_df, "person_id", "left")
        .fillna(0, ["vehicles", "fines", "points", "manual_bans", "automatic_bans"])
        .select(
            "person_id",
            "vehicles",
            "fines",
            "manual_bans",
            (col("score") + col("points")).alias("score"),
            "automatic_bans",
            "crossing_fine_id",
            greatest("last_automatic", "last_manual").alias("last_ban_date"),
        )
    )


def points_in_force(
    spark: SparkSession, data_dir: str, as_of: date = date(2024, 12, 31)
) -> DataFrame:
    """Return each driver's current and peak active points, assuming that points expire.

    Points are active for `points_validity` days from the fine date. Opening scores and fines
    after `as_of` are excluded. `peak_date` is the first day on which the peak was reached.
    """
    fine_df = read_table(spark, data_dir, "fine").where(col("fine_date") <= as_of)
    points = col("points")
    validity_days = col("points_validity")
    fine_day = to_epoch_day(col("fine_date"))
    as_of_day = to_epoch_day(lit(as_of))

    def build_event(day: Column, delta: Column, issued_points: Column) -> Column:
        return struct(
            day.alias("day"), delta.alias("change"), issued_points.alias("given")
        )

    issue_event = build_event(
        fine_day, when(validity_days > 0, points).otherwise(0), points
    )
    expiry_event = when(
        validity_days > 0, build_event(fine_day + validity_days, -points, lit(0))
    )
    daily_df = (
        fine_df.select("driver_id", inline(array(issue_event, expiry_event)))
        .where(col("day") <= as_of_day)
        .groupBy("driver_id", "day")
        .agg(F.sum("change").alias("change"), F.sum("given").alias("given"))
    )
    # With at most one row per driver per day, a regular window is safe even for skewed keys.
    active_points = F.sum("change").over(Window.partitionBy("driver_id").orderBy("day"))
    return (
        daily_df.withColumn("in_force", active_points)
        .groupBy("driver_id")
        .agg(
            F.sum("given").alias("lifetime_points"),
            F.sum("change").alias("current_points"),
            F.max("in_force").alias("peak_points"),
            from_epoch_day(max_by("day", struct("in_force", -col("day")))).alias(
                "peak_date"
            ),
        )
    )


def ban_threshold_sweep(
    spark: SparkSession, data_dir: str, highest: int = 30
) -> DataFrame:
    """Count the bans and banned drivers that each threshold from 0 to `highest` would produce."""
    scored_df = ledger.with_running_score(
        *read_tables(spark, data_dir, "person", "fine")
    )
    score = col("score_after")
    # Count the fines per score and find each driver's maximum score in a single pass.
    score_stats_df = (
        scored_df.where(score > 0)
        .withColumn("capped", least(score, lit(highest + 1)))
        .groupingSets([["capped"], ["driver_id"]], "capped", "driver_id")
        .agg(
            count("*").alias("fines"),
            least(F.max(score), lit(highest + 1)).alias("level"),
        )
    )
    histogram_df = score_stats_df.groupBy("level").agg(
        F.sum(when(isnotnull("capped"), col("fines"))).alias("bans"),
        count("driver_id").alias("drivers"),
    )
    exceeded_df = histogram_df.withColumn(
        "threshold", explode(sequence(lit(0), col("level") - 1))
    )
    return (
        union_all(
            [
                exceeded_df,
                spark.range(0, highest + 1, numPartitions=1).toDF("threshold"),
            ]
        )
        .groupBy(col("threshold").cast("int").alias("threshold"))
        .agg(F.sum("bans").alias("bans"), F.sum("drivers").alias("drivers"))
        .fillna(0)
    )


def backdated_fine_effect(
    spark: SparkSession, data_dir: str, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """List fines whose ban decision would change if late-arriving fines were applied by date."""
    person_df, fine_df = read_tables(spark, data_dir, "person", "fine")
    cumulative_points = running_total(col("points"))
    fines_by_date = OrderedGroups.of(fine_df, ["driver_id"], ["fine_date", "fine_id"])
    scored_df = ledger.with_running_score(
        person_df, fines_by_date.annotate(points_by_date=cumulative_points).rows
    )
    comparison_df = scored_df.select(
        "fine_id",
        "driver_id",
        "fine_date",
        col("score_after").alias("score_by_arrival"),
        (col("opening_score") + col("points_by_date")).alias("score_by_date"),
    )
    return comparison_df.where(
        (comparison_df.score_by_arrival > threshold)
        != (comparison_df.score_by_date > threshold)
    )


def double_entered_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how duplicate fines inflated each driver's score and ban count.

    A duplicate matches an earlier fine on every column except its ID. For each driver with
    duplicates, the ledger is computed twice: as recorded, and after deduplication.
    """
    person_df, fine_df = read_tables(spark, data_dir, "person", "fine")
    dedup_cols = [name for name in FINE.columns if name != "fine_id"]
    deduplicated_df = materialize(
        fine_df.groupBy(dedup_cols)
        .agg(F.min("fine_id").alias("fine_id"), (count("*") - 1).alias("copies"))
        .select("driver_id", "fine_id", "points", "copies")
    )
    ban_count = count_if(ledger.causes_ban())
    recorded_by_driver = ledger.with_running_score(person_df, fine_df).groupBy(
        "driver_id"
    )
    corrected_df = (
        ledger.with_running_score(person_df, deduplicated_df)
        .groupBy("driver_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.sum(col("copies") * col("points")).alias("extra_points"),
            ban_count.alias("bans_without_copies"),
            (F.max("opening_score") + F.sum("points")).alias("corrected_score"),
        )
        .where(col("copies") > 0)
    )
    return corrected_df.join(
        recorded_by_driver.agg(ban_count.alias("bans_recorded")), "driver_id"
    ).select(
        "driver_id",
        "copies",
        "extra_points",
        "bans_recorded",
        "bans_without_copies",
        "corrected_score",
    )
