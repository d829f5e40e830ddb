"""Look up vehicles by plate, and current plates by vehicle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    format_string,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from roadledger.operators.asof import asof_join
from roadledger.operators.frames import union_all
from roadledger.operators.ordered import OrderedGroups, row_number, group_aggregate
from roadledger.operators.skew import salted_join
from roadledger.runtime.scratch import materialize

# The registry's response message for an unknown plate.
UNKNOWN_PLATE_MESSAGE = "Vozidlo s špz %s neexistuje v databázi."

# Order by effective date, so a late-arriving registration isn't mistaken for the latest.
REGISTRATION_ORDER = ("registration_date", "registration_id")


def latest_registration_value(value: Column | str) -> Column:
    """Return an aggregate expression that takes `value` from each group's latest registration."""
    return max_by(value, struct(*REGISTRATION_ORDER))


def get_latest_registrations(registration: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the latest registration for each VIN."""
    latest = latest_registration_value(struct(*columns)).alias("latest")
    return registration.groupBy("vin").agg(latest).select("vin", "latest.*")


def join_registration_at_theft(
    theft: DataFrame, registration: DataFrame, *columns: str
) -> DataFrame:
    """Add `columns` from the vehicle's registration as of the theft date, or nulls if none."""
    theft_order = ("theft_date", "theft_id")
    return asof_join(
        theft, registration, "vin", theft_order, REGISTRATION_ORDER, columns
    )


def vehicle_caption() -> Column:
    """Format a vehicle's production year and model for lookup results."""
    return concat_ws(" ", "production_year", "model")


def build_plate_directory(registration: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Return one row per plate ever issued to a known vehicle, with its number of `matches`.

    `production_year` and `model` are null unless there is exactly one match.
    """
    match_count = count("*")
    single_match_columns = [
        when(match_count == 1, F.max(name)).alias(name)
        for name in ("production_year", "model")
    ]
    issued_plates = registration.where(col("plate") != "").join(vehicle, "vin")
    return issued_plates.groupBy("plate").agg(
        match_count.alias("matches"), *single_match_columns
    )


def resolve_plate_requests(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Deduplicate requests and resolve each as `found`, `not_found` or `ambiguous`.

    Plates aren't unique, and one that was registered twice must not fail the whole batch.
    """
    distinct_requests = requests.select("request_id", "plate").distinct()
    joined = salted_join(distinct_requests, directory, "plate", "left", like=requests)
    is_unknown = isnull("matches")
    is_unique = col("matches") == 1
    status = (
        when(is_unknown, "not_found").when(is_unique, "found").otherwise("ambiguous")
    )
    not_found_message = format_string(UNKNOWN_PLATE_MESSAGE, coalesce("plate", lit("")))
    message = when(is_unknown, not_found_message).when(is_unique, vehicle_caption())
    results = joined.withColumns({"status": status, "message": message})
    return results.select(
        "request_id", "plate", "status", "production_year", "model", "message"
    )


def find_registrations_by_plate(
    plates: Sequence[str], registration: DataFrame, vehicle: DataFrame
) -> DataFrame:
    """Return each plate's registrations of known vehicles, numbered by `match_no` from 1.

    An unmatched plate gets one row with `match_no` 0. The plate filter is pushed down to the scan.
    """
    distinct_plates = sorted(set(plates))
    filtered = registration.where(
        col("plate").isin([plate for plate in distinct_plates if plate])
    )
    matched = materialize(
        filtered.join(vehicle.select("vin", vehicle_caption().alias("message")), "vin")
    )
    numbered = OrderedGroups.of(matched, ["plate"], ["registration_id"]).annotate(
        match_no=row_number(), matches=group_aggregate(F.sum, lit(1))
    )
    status = when(col("matches") == 1, "found").otherwise("ambiguous")
    requested = registration.sparkSession.range(1).select(
        explode(lit(distinct_plates)).alias("plate")
    )
    unmatched = requested.join(
        matched.select("plate").distinct(), "plate", "left_anti"
    ).withColumns(
        {
            "status": lit("not_found"),
            "message": format_string(UNKNOWN_PLATE_MESSAGE, "plate"),
        }
    )
    match_no = zeroifnull("match_no").cast("int").alias("match_no")
    detail_columns = ["registration_id", "registration_date", "vin", "message"]
    results = union_all([numbered.rows.withColumn("status", status), unmatched])
    return results.select("plate", match_no, "status", *detail_columns)
