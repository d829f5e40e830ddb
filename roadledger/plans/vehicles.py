"""Ownership and theft history per vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lag,
    lit,
    max_by,
)

from roadledger.operators.ordered import (
    OrderedGroups,
    lead_struct,
    row_number,
    lag_struct,
    group_aggregate,
)
from roadledger.registry.plates import REGISTRATION_ORDER, latest_registration_value
from roadledger.schema import NOT_FOUND
from roadledger.sources.tables import read_table, read_tables


def ownership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vehicle's ownership periods (SCD Type 2) from its registrations.

    Consecutive registrations with the same owner form one period. `valid_to` is exclusive and
    equals the next period's `valid_from`, or is null for the current period.
    """
    registration_df = read_table(spark, data_dir, "registration")
    period_starts = (
        OrderedGroups.of(registration_df, ["vin"], REGISTRATION_ORDER)
        .annotate(
            before=lag_struct("owner_id"),
            nth=row_number(),
            total=group_aggregate(F.sum, lit(1)),
        )
        .where(~col("owner_id").eqNullSafe(col("before.owner_id")))
        .annotate(period_no=row_number(), next=lead_struct("registration_date", "nth"))
    )
    return period_starts.rows.select(
        "vin",
        col("period_no").cast("int"),
        "owner_id",
        col("registration_date").alias("valid_from"),
        col("next.registration_date").alias("valid_to"),
        (coalesce("next.nth", col("total") + 1) - col("nth")).alias("registrations"),
    )


def vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vehicle for a buyer or insurer: owners, current plate, thefts, damage.

    `shortest_theft_gap` is the minimum number of days between distinct theft dates, and
    `still_missing` reflects only the latest theft report.
    """
    vehicle_df, registration_df, theft_df = read_tables(
        spark, data_dir, "vehicle", "registration", "theft"
    )
    registration_stats_df = registration_df.groupBy("vin").agg(
        count("*").alias("registrations"),
        count_distinct("owner_id").alias("owners"),
        latest_registration_value("plate").alias("current_plate"),
    )
    return (
        vehicle_df.select("vin")
        .join(registration_stats_df, "vin", "left")
        .join(_aggregate_theft_history(theft_df), "vin", "left")
        .fillna(0, ["registrations", "owners", "thefts", "total_damage"])
        .fillna({"still_missing": False})
    )


def _aggregate_theft_history(theft_df: DataFrame) -> DataFrame:
    daily_df = theft_df.groupBy("vin", "theft_date").agg(
        count("*").alias("thefts"),
        F.sum("damage").alias("damage"),
        max_by(col("status") == NOT_FOUND, "theft_id").alias("missing"),
    )
    # With at most one row per vehicle per day, a regular window is safe even for skewed keys.
    previous_theft_date = lag("theft_date").over(
        Window.partitionBy("vin").orderBy("theft_date")
    )
    return (
        daily_df.withColumn("gap", datediff("theft_date", previous_theft_date))
        .groupBy("vin")
        .agg(
            F.sum("thefts").alias("thefts"),
            F.sum("damage").alias("total_damage"),
            F.min("gap").alias("shortest_theft_gap"),
            max_by("missing", "theft_date").alias("still_missing"),
        )
    )
