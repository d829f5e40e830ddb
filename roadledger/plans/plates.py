"""Plate reports: stolen plate watchlist, conflicts, point-in-time lookups and fuzzy matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    length,
    lit,
    translate,
    when,
)

from roadledger.functions.conversion import empty_to_null
from roadledger.functions.text import ascii_upper
from roadledger.operators.asof import asof_join
from roadledger.operators.ordered import OrderedGroups, lead_struct
from roadledger.operators.similarity import one_substitution_join
from roadledger.operators.skew import fan_out_join, salted_join
from roadledger.registry.plates import REGISTRATION_ORDER, get_latest_registrations
from roadledger.registry.reports import still_missing
from roadledger.runtime.scratch import materialize
from roadledger.sources.tables import read_table, read_tables


def stolen_plate_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every plate ever issued to the vehicle in each open theft.

    Old plates are included because a thief may reuse one. `is_current` marks the latest plate.
    """
    theft, vehicle, registration = read_tables(
        spark, data_dir, "theft", "vehicle", "registration"
    )
    latest = get_latest_registrations(registration, "plate").withColumnRenamed(
        "plate", "worn"
    )
    open_thefts = still_missing(theft).select("theft_id", "vin", "theft_date")
    stolen_vehicles = vehicle.join(
        open_thefts.select("vin").distinct(), "vin", "left_semi"
    )
    vehicle_details = stolen_vehicles.select("vin", "model", "colour").join(
        latest, "vin"
    )
    plates = registration.select("vin", "plate").distinct()
    issued_plates = salted_join(plates, vehicle_details, "vin", like=registration)
    is_current = (col("plate") == col("worn")).alias("is_current")
    watchlist = fan_out_join(open_thefts, materialize(issued_plates), "vin")
    return watchlist.select(
        "theft_id", "plate", "vin", "model", "colour", "theft_date", is_current
    )


def plate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and classify plates with multiple registrations, for which a lookup is ambiguous.

    A plate is `shared` if it is the latest plate of two or more vehicles, otherwise `reissued` if
    it was ever issued to more than one vehicle, and otherwise `same_vehicle`.
    """
    registration = read_table(spark, data_dir, "registration")
    duplicates = (
        registration.groupBy("plate")
        .agg(count("*").alias("registrations"), count_distinct("vin").alias("vehicles"))
        .where(col("registrations") > 1)
    )
    by_plate = get_latest_registrations(registration, "plate").groupBy("plate")
    conflict_type = (
        when(col("current_vehicles") > 1, "shared")
        .when(col("vehicles") > 1, "reissued")
        .otherwise("same_vehicle")
    )
    return (
        duplicates.join(
            by_plate.agg(count("*").alias("current_vehicles")), "plate", "left"
        )
        .fillna({"current_vehicles": 0})
        .withColumn("conflict", conflict_type)
    )


def plate_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each request to the plate's latest registration as of the request date.

    `still_worn` is true if the vehicle had not been re-registered by that date. A re-registration
    that kept the same plate would itself have been the match.
    """
    requests, registration = read_tables(
        spark, data_dir, "plate_request", "registration"
    )
    history = OrderedGroups.of(registration, ["vin"], REGISTRATION_ORDER)
    issued_plates = history.annotate(next=lead_struct("registration_date")).rows
    request_date = col("requested_at").cast("date").alias("day")
    unique_requests = materialize(
        requests.select("request_id", "plate", request_date).distinct()
    )
    matched = asof_join(
        unique_requests,
        issued_plates.withColumn("plate", empty_to_null("plate")),
        on="plate",
        left_order=("day", "request_id"),
        right_order=REGISTRATION_ORDER,
        columns=["registration_id", "vin", "owner_id", "next"],
    )
    is_superseded = coalesce(col("next.registration_date") <= col("day"), lit(False))
    is_current = when(isnotnull("registration_id"), ~is_superseded).alias("still_worn")
    return matched.select(
        "request_id", "plate", "registration_id", "vin", "owner_id", is_current
    )


def plate_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest registered plates for lookups that failed due to case, separators or one character.

    `distance` is the Hamming distance after removing spaces and hyphens from the requested plate
    and uppercasing a-z. `requests` is the number of distinct requests with that exact spelling.
    """
    requests, registration = read_tables(
        spark, data_dir, "plate_request", "registration"
    )
    registered = registration.select("plate").distinct()
    max_plate_length = registration.agg(F.max(length("plate"))).scalar()
    unmatched = (
        requests.groupBy("plate")
        .agg(count_distinct("request_id").alias("requests"))
        .join(registered, "plate", "left_anti")
        .withColumn("cleaned", ascii_upper(translate("plate", " -", "")))
        # Strings longer than every plate can't match. Drop them to avoid masking each position.
        .where(length("cleaned") <= max_plate_length)
    )
    candidates = registered.toDF("candidate_plate")
    pairs = one_substitution_join(unmatched, candidates, "cleaned", "candidate_plate")
    return pairs.select(
        col("plate").alias("requested_plate"), "candidate_plate", "distance", "requests"
    )
