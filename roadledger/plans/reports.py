"""Standard reports and plate lookups. The logic is implemented in `roadledger.registry`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from roadledger.registry import reports
from roadledger.registry.ledger import all_bans
from roadledger.registry.plates import (
    find_registrations_by_plate,
    resolve_plate_requests,
    build_plate_directory,
)
from roadledger.schema import TRAFFIC_DEPARTMENT
from roadledger.sources.tables import read_table, read_tables


def registrations_after_year(
    spark: SparkSession, data_dir: str, year: int = reports.BUILT_AFTER
) -> DataFrame:
    """List all registrations of vehicles built after `year`."""
    vehicle_df, registration_df = read_tables(
        spark, data_dir, "vehicle", "registration"
    )
    return reports.registrations_after_year(vehicle_df, registration_df, year)


def unrecovered_thefts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unrecovered thefts with the vehicle's model."""
    return reports.unrecovered_thefts(*read_tables(spark, data_dir, "vehicle", "theft"))


def banned_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vehicle owners with a manual or automatic ban, one row per owner and ban duration."""
    person_df, vehicle_df, fine_df, ban_df = read_tables(
        spark, data_dir, "person", "vehicle", "fine", "ban"
    )
    return reports.banned_owners(
        person_df, vehicle_df, all_bans(person_df, fine_df, ban_df)
    )


def vehicles_per_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count vehicles per owner."""
    return reports.vehicles_per_owner(
        *read_tables(spark, data_dir, "person", "vehicle")
    )


def officer_theft_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the theft count and average damage for each recording officer."""
    return reports.officer_theft_stats(*read_tables(spark, data_dir, "person", "theft"))


def never_fined(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the people who have never received a fine."""
    return reports.never_fined(*read_tables(spark, data_dir, "person", "fine"))


def department_vehicle_owners(
    spark: SparkSession, data_dir: str, department: str = TRAFFIC_DEPARTMENT
) -> DataFrame:
    """List the officers in `department` who own a vehicle."""
    person_df, vehicle_df = read_tables(spark, data_dir, "person", "vehicle")
    return reports.department_vehicle_owners(person_df, vehicle_df, department)


def recovered_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of thefts whose vehicle was recovered, with the registry's message."""
    return reports.recovered_percentage(read_table(spark, data_dir, "theft"))


def find_vehicle_by_plate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each plate request to a vehicle's year and model, or report why the lookup failed."""
    request_df, registration_df, vehicle_df = read_tables(
        spark, data_dir, "plate_request", "registration", "vehicle"
    )
    return resolve_plate_requests(
        request_df, build_plate_directory(registration_df, vehicle_df)
    )


def plate_inquiry(
    spark: SparkSession,
    data_dir: str,
    plates: Sequence[str] = ("TAT813RA", "BMW46M3E", "FLAA1", "FLAA3", "PREV0Z1"),
) -> DataFrame:
    """Look up the given plates, returning all matching registrations for ambiguous plates."""
    return find_registrations_by_plate(
        plates, *read_tables(spark, data_dir, "registration", "vehicle")
    )
