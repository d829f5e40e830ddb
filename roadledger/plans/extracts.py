"""Basic extracts and aggregations, each a single-step query over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnull, when

from roadledger.functions.conversion import to_iso_date
from roadledger.functions.ratios import percentage
from roadledger.functions.text import matches
from roadledger.operators.skew import salted_join
from roadledger.registry.plates import vehicle_caption
from roadledger.registry.reports import names, recovery_counts, theft_aggregates
from roadledger.schema import CITIZEN, FOUND, PLATE_PATTERN
from roadledger.sources.tables import read_table, read_tables


def all_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the vehicle table with its declared schema."""
    return read_table(spark, data_dir, "vehicle")


def contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select only the ID, name and contact details of each person."""
    return read_table(spark, data_dir, "person").select(
        "person_id",
        "first_name",
        "last_name",
        col("address").alias("postal_address"),
        "email",
    )


def thefts_with_status(
    spark: SparkSession, data_dir: str, status: str = FOUND
) -> DataFrame:
    """Filter theft reports by status. The match is case- and accent-sensitive."""
    return read_table(spark, data_dir, "theft").where(col("status") == status)


def serious_fines(
    spark: SparkSession, data_dir: str, above_points: int = 3, min_validity: int = 365
) -> DataFrame:
    """List fines with more than `above_points` points and a validity of at least `min_validity`."""
    is_serious = (col("points") > above_points) & (
        col("points_validity") >= min_validity
    )
    return read_table(spark, data_dir, "fine").where(is_serious)


def incomplete_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the citizens without a recorded licence, and anyone whose score is null or negative."""
    is_unlicensed = (col("person_type") == CITIZEN) & isnull("licence_classes")
    return (
        read_table(spark, data_dir, "person")
        .where(is_unlicensed | isnull("score") | (col("score") < 0))
        .select("person_id", "person_type", "licence_classes", "score")
    )


def vehicles_with_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each vehicle with the name of its owner."""
    person, vehicle = read_tables(spark, data_dir, "person", "vehicle")
    ownership = vehicle.select("vin", "model", col("owner_id").alias("person_id"))
    return ownership.join(names(person), "person_id")


def vehicles_of_banned_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """List vehicles whose owner has a manual ban, with the ban count and longest duration.

    Bans are aggregated before the join to avoid fanning out to one row per vehicle and ban.
    """
    person, vehicle, ban = read_tables(spark, data_dir, "person", "vehicle", "ban")
    ban_stats = ban.groupBy(col("driver_id").alias("person_id")).agg(
        count("*").alias("bans"), F.max("duration").alias("longest_ban")
    )
    ownership = vehicle.select(col("owner_id").alias("person_id"), "vin")
    return salted_join(
        ownership, names(person).join(ban_stats, "person_id"), "person_id"
    )


def unregistered_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vehicles that were never issued a plate."""
    vehicle, registration = read_tables(spark, data_dir, "vehicle", "registration")
    return vehicle.join(registration.select("vin").distinct(), "vin", "left_anti")


def stolen_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the vehicles with at least one theft report, one row per vehicle."""
    vehicle, theft = read_tables(spark, data_dir, "vehicle", "theft")
    return vehicle.join(theft.select("vin").distinct(), "vin", "left_semi")


def registration_of_plate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations per requested plate, with the registration ID if the match is unique."""
    requests, registration = read_tables(
        spark, data_dir, "plate_request", "registration"
    )
    unique_match_id = when(count("*") == 1, F.max("registration_id")).alias(
        "registration_id"
    )
    per_plate = registration.groupBy("plate").agg(
        count("*").alias("matches"), unique_match_id
    )
    deduped = requests.select("request_id", "plate").distinct()
    joined = salted_join(deduped, per_plate, "plate", "left", like=requests).fillna(
        {"matches": 0}
    )
    return joined.select("request_id", "plate", "matches", "registration_id")


def ban_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct durations of each driver's manual bans."""
    return read_table(spark, data_dir, "ban").select("driver_id", "duration").distinct()


def fleet_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles by type, emission class and roadworthiness."""
    vehicle = read_table(spark, data_dir, "vehicle")
    by_category = vehicle.groupBy("vehicle_type", "emission_class", "roadworthiness")
    return by_category.agg(count("*").alias("vehicles"))


def damage_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the theft count and mean damage by place and status."""
    return (
        read_table(spark, data_dir, "theft")
        .groupBy("place", "status")
        .agg(*theft_aggregates())
    )


def theft_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the theft reports, returning one row even if the table is empty."""
    return read_table(spark, data_dir, "theft").agg(count("*").alias("total"))


def recovered_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and recovered thefts in a single pass."""
    return read_table(spark, data_dir, "theft").agg(*recovery_counts())


def well_formed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each request's plate has a valid format. The flag is null for a null plate."""
    is_well_formed = matches(col("plate"), PLATE_PATTERN).alias("well_formed")
    requests = read_table(spark, data_dir, "plate_request").select(
        "request_id", "plate"
    )
    return requests.distinct().select("*", is_well_formed)


def recovery_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's theft recovery rate, or null if it was never stolen."""
    vehicle, theft = read_tables(spark, data_dir, "vehicle", "theft")
    counts = theft.groupBy("vin").agg(*recovery_counts())
    vehicle_counts = vehicle.select("vin").join(counts, "vin", "left").fillna(0)
    return vehicle_counts.withColumn(
        "percentage", percentage(col("recovered"), col("total"))
    )


def vehicle_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's caption as shown in plate lookup results."""
    return read_table(spark, data_dir, "vehicle").select(
        "vin", vehicle_caption().alias("caption")
    )


def penalty_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each incoming penalty's date and compute its arrival delay in days."""
    parsed_date = to_iso_date(col("penalty_date"))
    delay = datediff(col("received_at").cast("date"), parsed_date)
    feed = read_table(spark, data_dir, "penalty_feed")
    return feed.select(
        "seq", parsed_date.alias("penalty_date"), delay.alias("days_late")
    ).distinct()
