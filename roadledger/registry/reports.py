"""The registry's standard reports.

Child tables are pre-aggregated to one row per person before joining to `person`, so hot keys such
as fleet owners or busy officers don't skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, count, count_if, lit, when

from roadledger.functions.ratios import exact_mean, percentage, format_percentage
from roadledger.schema import FOUND, NOT_FOUND, OFFICER, TRAFFIC_DEPARTMENT

# The registry's message text for the recovery rate report.
RECOVERED_MESSAGE = "% ukradnutých vozidiel bolo nájdených."
NO_THEFTS_MESSAGE = "Žiadne vozidlá neboli ukradnuté"

BUILT_AFTER = 2000


def names(person: DataFrame) -> DataFrame:
    """Select the person ID and name columns used in reports."""
    return person.select("person_id", "first_name", "last_name")


def distinct_person_ids(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a person foreign key column, aliased to `person_id`."""
    return df.select(col(column).alias("person_id")).distinct()


def still_missing(theft: DataFrame) -> DataFrame:
    """Return theft reports marked as not found, regardless of later reports on the same vehicle."""
    return theft.where(col("status") == NOT_FOUND)


def registrations_after_year(
    vehicle: DataFrame, registration: DataFrame, year: int = BUILT_AFTER
) -> DataFrame:
    """Return all registrations, including superseded ones, of vehicles built after `year`."""
    newer_vehicles = vehicle.where(col("production_year") > year)
    joined = registration.join(newer_vehicles, "vin")
    return joined.select(
        "model", "vin", "production_year", "registration_date", "plate"
    )


def unrecovered_thefts(vehicle: DataFrame, theft: DataFrame) -> DataFrame:
    """Return unrecovered thefts with the vehicle's model."""
    joined = still_missing(theft).join(vehicle, "vin")
    return joined.select("theft_id", "model", "place", "theft_date")


def banned_owners(person: DataFrame, vehicle: DataFrame, bans: DataFrame) -> DataFrame:
    """Return vehicle owners who were ever banned, one row per owner and distinct ban duration."""
    owners = names(person).join(
        distinct_person_ids(vehicle, "owner_id"), "person_id", "left_semi"
    )
    durations = bans.select(col("driver_id").alias("person_id"), "duration").distinct()
    return owners.join(durations, "person_id")


def vehicles_per_owner(person: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Count vehicles per owner. People without a vehicle are excluded."""
    by_owner = vehicle.groupBy(col("owner_id").alias("person_id"))
    return names(person).join(
        by_owner.agg(count("*").alias("vehicle_count")), "person_id"
    )


def theft_aggregates() -> list[Column]:
    """Return the aggregate expressions for the officer report."""
    return [
        count("*").alias("theft_count"),
        exact_mean(col("damage")).alias("avg_damage"),
    ]


def with_officer_names(person: DataFrame, officer_stats: DataFrame) -> DataFrame:
    """Replace `officer_id` with `person_id` and name columns, dropping unknown officers."""
    return names(person).join(
        officer_stats.withColumnRenamed("officer_id", "person_id"), "person_id"
    )


def officer_theft_stats(person: DataFrame, theft: DataFrame) -> DataFrame:
    """Return the theft count and average damage for each person who has recorded a theft."""
    return with_officer_names(
        person, theft.groupBy("officer_id").agg(*theft_aggregates())
    )


def never_fined(person: DataFrame, fine: DataFrame) -> DataFrame:
    """Return people, including officers, who have never received a fine."""
    return names(person).join(
        distinct_person_ids(fine, "driver_id"), "person_id", "left_anti"
    )


def department_vehicle_owners(
    person: DataFrame, vehicle: DataFrame, department: str = TRAFFIC_DEPARTMENT
) -> DataFrame:
    """Return the officers in `department` who own a vehicle."""
    officers = person.where(
        (col("person_type") == OFFICER) & (col("department") == department)
    )
    return names(officers).join(
        distinct_person_ids(vehicle, "owner_id"), "person_id", "left_semi"
    )


def recovery_counts() -> list[Column]:
    """Return the `total` and `recovered` aggregates. They count theft reports, not vehicles."""
    return [
        count("*").alias("total"),
        count_if(col("status") == FOUND).alias("recovered"),
    ]


def with_recovery_rate(counts: DataFrame) -> DataFrame:
    """Add `percentage` and the registry's `message` to the result of `recovery_counts`."""
    recovered = col("recovered")
    total = col("total")
    rate_message = concat(format_percentage(recovered, total), lit(RECOVERED_MESSAGE))
    message = when(total > 0, rate_message).otherwise(NO_THEFTS_MESSAGE)
    return counts.withColumns(
        {"percentage": percentage(recovered, total), "message": message}
    )


def recovered_percentage(theft: DataFrame) -> DataFrame:
    """Return the recovery rate of theft reports as a single row, even for empty input."""
    return with_recovery_rate(theft.agg(*recovery_counts()))
