"""Data quality audits of the stored tables: constraint violations and valid but suspect records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    replace,
    substr,
    when,
    year,
)

from roadledger.operators.frames import union_all
from roadledger.operators.skew import salted_join
from roadledger.registry.integrity import count_violations
from roadledger.schema import OFFICER, TABLES
from roadledger.sources.tables import DataFolder, read_table, read_tables

_ALL_TABLES = ("person", "vehicle", "registration", "theft", "fine", "ban")


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows that violate each declared rule, key and foreign key of each table."""
    source = DataFolder(spark, data_dir)
    return union_all(
        count_violations(source, table).select(lit(table.name).alias("table_name"), "*")
        for table in TABLES
    )


def birth_number_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the people whose birth number doesn't begin with their birth date as YYMMDD."""
    expected_prefix = replace(
        substr(col("birth_date").cast("string"), lit(-8)), lit("-")
    )
    return (
        read_table(spark, data_dir, "person")
        .select("person_id", "birth_date", expected_prefix.alias("expected_start"))
        .where(~col("person_id").startswith(col("expected_start")))
    )


def officer_role_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records created by someone who isn't an officer, or by the record's own subject.

    The subject is the owner in a registration, the fined or banned driver, or the current
    owner of a stolen vehicle. A record that has both findings is listed twice.
    """
    person, vehicle, registration, theft, fine, ban = read_tables(
        spark, data_dir, *_ALL_TABLES
    )

    def select_records(table_name: str, df: DataFrame, subject_col: str) -> DataFrame:
        return df.select(
            lit(table_name).alias("source_table"),
            col(f"{table_name}_id").alias("record_id"),
            "officer_id",
            (col("officer_id") == col(subject_col)).alias("own_case"),
        )

    records = union_all(
        [
            select_records("registration", registration, "owner_id"),
            select_records("theft", theft.join(vehicle, "vin", "left"), "owner_id"),
            select_records("fine", fine, "driver_id"),
            select_records("ban", ban, "driver_id"),
        ]
    )
    officers = person.where(col("person_type") == OFFICER).select("person_id")
    findings = array(
        when(isnull("person_id"), "not_an_officer"), when(col("own_case"), "own_case")
    )
    return (
        records.join(officers, col("officer_id") == col("person_id"), "left")
        .select(
            "source_table",
            "record_id",
            explode(findings).alias("finding"),
            "officer_id",
        )
        .dropna(subset="finding")
    )


def chronology_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records dated before a birth, a vehicle's production or its first registration.

    `years_early` is the difference in calendar years, so it is 0 for dates in the same year.
    """
    person, vehicle, registration, theft, fine, ban = read_tables(
        spark, data_dir, *_ALL_TABLES
    )
    person_events = union_all(
        [
            _select_events(fine, "fine", "birth", "driver_id"),
            _select_events(ban, "ban", "birth", "driver_id"),
            _select_events(registration, "registration", "birth", "owner_id"),
        ]
    )
    birth_dates = person.select(
        col("person_id").alias("subject"), col("birth_date").alias("limit")
    )
    production_years = vehicle.select(col("vin").alias("subject"), "production_year")
    first_registrations = registration.groupBy(col("vin").alias("subject")).agg(
        F.min("registration_date").alias("limit")
    )
    thefts = salted_join(
        _select_events(theft, "theft", "registration", "vin"),
        first_registrations,
        "subject",
    )
    registrations = _select_events(registration, "registration", "production", "vin")

    dated_events = union_all([person_events.join(birth_dates, "subject"), thefts])
    early_events = dated_events.where(col("event_date") < col("limit"))
    production_year = col("production_year")
    early_registrations = registrations.join(production_years, "subject").where(
        year("event_date") < production_year
    )
    return union_all(
        [
            _select_findings(early_events, year("limit")),
            _select_findings(early_registrations, production_year),
        ]
    )


def _select_events(
    df: DataFrame, table_name: str, reference_event: str, subject_col: str
) -> DataFrame:
    return df.select(
        lit(f"{table_name}_before_{reference_event}").alias("finding"),
        col(f"{table_name}_id").alias("record_id"),
        col(f"{table_name}_date").alias("event_date"),
        col(subject_col).alias("subject"),
    )


def _select_findings(events: DataFrame, reference_year: Column) -> DataFrame:
    years_early = (reference_year - year("event_date")).alias("years_early")
    return events.select("finding", "record_id", "event_date", years_early)
