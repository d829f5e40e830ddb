"""Theft reports by owner, model, vehicle type and place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    get,
    grouping_id,
    isnotnull,
    lit,
    lower,
    row_number,
    trim,
    year,
)

from roadledger.functions.ratios import percentage, ratio
from roadledger.operators.asof import asof_join
from roadledger.operators.ranking import rank_descending
from roadledger.registry.plates import join_registration_at_theft
from roadledger.registry.reports import recovery_counts, still_missing
from roadledger.runtime.scratch import materialize
from roadledger.sources.tables import read_table, read_tables


def owner_at_theft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stolen vehicle's registered owner and plate as of the theft date."""
    theft_df, registration_df = read_tables(spark, data_dir, "theft", "registration")
    theft_keys_df = theft_df.select("theft_id", "vin", "theft_date")
    return join_registration_at_theft(
        theft_keys_df, registration_df, "registration_id", "owner_id", "plate"
    )


def registered_while_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List registrations dated after a vehicle's unrecovered theft, with the latest such theft.

    Either the vehicle was recovered and the report is stale, or it was given a new identity.
    """
    theft_df, registration_df = read_tables(spark, data_dir, "theft", "registration")
    day_before = date_sub("registration_date", 1)
    joined_df = asof_join(
        registration_df.withColumn("day_before", day_before),
        still_missing(theft_df),
        on="vin",
        left_order=("day_before", "registration_id"),
        right_order=("theft_date", "theft_id"),
        columns=["theft_id", "theft_date"],
    )
    return joined_df.where(isnotnull("theft_id")).drop("day_before")


def theft_rate_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the models by the share of their vehicles that have been stolen."""
    vehicle_df, theft_df = read_tables(spark, data_dir, "vehicle", "theft")
    model_stats_df = materialize(
        vehicle_df.join(theft_df.groupBy("vin").count(), "vin", "left")
        .groupBy("model")
        .agg(
            count("*").alias("vehicles"),
            count("count").alias("stolen_vehicles"),
            coalesce(F.sum("count"), lit(0)).alias("thefts"),
        )
    )
    stolen_count = col("stolen_vehicles")
    vehicle_count = col("vehicles")
    # Unlike a double, 25 decimal places can distinguish any two ratios of 12-digit counts.
    theft_rate = stolen_count.cast("decimal(24,12)") / vehicle_count.cast(
        "decimal(12,0)"
    )
    rates_df = model_stats_df.withColumn(
        "stolen_per_1000", ratio(stolen_count * 1000, vehicle_count)
    )
    ranked_df = rank_descending(rates_df, [], theft_rate, "model", "risk_rank")
    return ranked_df.withColumn("risk_rank", col("risk_rank").cast("int"))


def recovery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate recovery rate and damage by year and vehicle type, with all subtotals.

    Subtotal rows show `all` for rolled-up dimensions, and `grouping_level` identifies the grouping
    set. Vehicles missing from the `vehicle` table get the type `unknown`.
    """
    theft_df, vehicle_df = read_tables(spark, data_dir, "theft", "vehicle")
    # Pre-aggregate at the finest grain so the cube expands groups rather than raw theft rows.
    preaggregated_df = (
        theft_df.join(vehicle_df, "vin", "left")
        .groupBy(
            year("theft_date").cast("string").alias("theft_year"),
            coalesce("vehicle_type", lit("unknown")).alias("vehicle_type"),
        )
        .agg(*recovery_counts(), F.sum("damage").alias("damage"))
    )
    grouping_level = get(
        lit(["year_type", "year", "type", "total"]), grouping_id().cast("int")
    )
    cube_df = preaggregated_df.cube("theft_year", "vehicle_type").agg(
        F.sum("total").alias("thefts"),
        F.sum("recovered").alias("recovered"),
        percentage(F.sum("recovered"), F.sum("total")).alias("percentage"),
        F.sum("damage").alias("total_damage"),
        grouping_level.alias("grouping_level"),
    )
    return cube_df.fillna("all").select("grouping_level", *cube_df.columns[:-1])


def theft_hotspots(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Find the places with the most thefts per year, ignoring case and surrounding spaces."""
    place_stats_df = (
        read_table(spark, data_dir, "theft")
        .groupBy(
            year("theft_date").alias("theft_year"), lower(trim("place")).alias("place")
        )
        .agg(count("*").alias("thefts"), F.sum("damage").alias("total_damage"))
    )
    # Spark also applies the limit before the shuffle, so a task emits at most `top` rows per year.
    sort_order = [desc("thefts"), desc("total_damage"), "place"]
    rank = row_number().over(Window.partitionBy("theft_year").orderBy(*sort_order))
    hotspots_df = place_stats_df.withColumn("place_rank", rank).where(
        col("place_rank") <= top
    )
    return hotspots_df.select(
        "theft_year", "place_rank", "place", "thefts", "total_damage"
    )
