"""Data quality reports on incoming feeds, run before loading.

Each check evaluates its own rule regardless of a row's other violations, and deduplicates repeated
deliveries. Row-level rules are evaluated during the scan, so only the violations are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    struct,
    when,
)

from roadledger.functions.ratios import percentage
from roadledger.operators.frames import union_all
from roadledger.operators.skew import salted_join
from roadledger.registry import validation
from roadledger.registry.validation import (
    INVALID,
    ORPHAN,
    VALID,
    ViolationType,
    ValidationRule,
)
from roadledger.runtime.scratch import materialize
from roadledger.schema import FEEDS, PERSON, PERSON_FEED, VEHICLE, Feed, Table
from roadledger.sources.tables import DataFolder, read_table

_LOCATION_COLUMNS = ("feed", "seq", "column_name")


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every required value that is null or empty."""
    return _find_violations(spark, data_dir, {ViolationType.MISSING}).select(
        *_LOCATION_COLUMNS
    )


def malformed_values(
    spark: SparkSession, data_dir: str, column: str | None = None
) -> DataFrame:
    """Report birth numbers, emails, VINs and plates that don't match their expected format."""
    return _find_violations(spark, data_dir, {ViolationType.MALFORMED}, column)


def malformed_birth_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report birth numbers that don't match YYMMDD, an optional slash and three or four digits."""
    return malformed_values(spark, data_dir, "person_id")


def malformed_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report emails that aren't a local part of letters, digits and dots at a two-label domain."""
    return malformed_values(spark, data_dir, "email")


def malformed_vins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new VINs that aren't a digit, ten uppercase letters or digits, and six digits."""
    return malformed_values(spark, data_dir, "vin")


def malformed_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new plates that lack a digit or contain an invalid character."""
    return malformed_values(spark, data_dir, "plate")


def disallowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report person types, theft statuses and penalty kinds that aren't allowed."""
    return _find_violations(spark, data_dir, {ViolationType.NOT_ALLOWED})


def bad_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numbers that fail to parse, have too many digits or violate a non-negative rule."""
    return _find_violations(
        spark,
        data_dir,
        {
            ViolationType.NOT_A_NUMBER,
            ViolationType.TOO_MANY_DIGITS,
            ViolationType.NEGATIVE,
        },
        details=lambda rule: [
            *_get_raw_value_columns(rule),
            lit(rule.fault.value).alias("problem"),
        ],
    )


def negative_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report damage, points and durations that are negative after rounding."""
    return _find_violations(spark, data_dir, {ViolationType.NEGATIVE})


def oversized_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numbers that exceed their column's precision after rounding."""
    return _find_violations(spark, data_dir, {ViolationType.TOO_MANY_DIGITS})


def overlong_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report strings over their column's UTF-8 byte limit, returning lengths instead of values."""

    def get_length_columns(rule: ValidationRule) -> list[Column]:
        return [
            lit(rule.field.max_bytes).alias("byte_limit"),
            octet_length(rule.field.name).alias("byte_length"),
            length(rule.field.name).alias("code_points"),
        ]

    return _find_violations(
        spark, data_dir, {ViolationType.TOO_LONG}, details=get_length_columns
    )


def wrong_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report officers who lack a badge, rank or department, and citizens who have one."""
    flags = zip(
        PERSON_FEED.subtype.columns, ["has_badge", "has_rank", "has_department"]
    )
    presence_columns = [
        validation.is_present(column).alias(flag) for column, flag in flags
    ]
    feed = read_table(spark, data_dir, "person_feed")
    violations = feed.where(validation.violates_subtype(PERSON_FEED.subtype))
    return violations.select(
        "seq", "person_id", "person_type", *presence_columns
    ).distinct()


def clashing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report birth numbers, badges and VINs that duplicate a stored row or an earlier feed row.

    `in_stored` is true if a stored row has the value, and `first_seq` is the earliest feed row with
    it. Invalid rows are also considered, so a load may still accept a row reported here.
    """
    return clashing_primary_keys(spark, data_dir).unionByName(
        clashing_badges(spark, data_dir)
    )


def clashing_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report birth numbers and VINs that duplicate a stored row or an earlier feed row."""
    source = DataFolder(spark, data_dir)
    return union_all(
        _find_key_conflicts(source, table, table.key) for table in (PERSON, VEHICLE)
    )


def clashing_badges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report badges that duplicate a stored row or an earlier feed row, compared numerically."""
    return _find_key_conflicts(DataFolder(spark, data_dir), PERSON, "badge_number")


def unknown_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign keys in the feeds that reference a person or vehicle that isn't stored.

    `pending` is true if the parent key is present in the parent table's own feed.
    """
    source = DataFolder(spark, data_dir)
    return union_all(
        _find_unknown_references(source, parent) for parent in (PERSON, VEHICLE)
    )


def screen_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed row against the stored tables as a dry run, listing all its violations."""
    return _validate_feeds(spark, data_dir).select("feed", "seq", "outcome", "reasons")


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, duplicates, invalid rows and orphans per feed and day."""
    outcome = col("outcome")
    row_count = count("*")
    return (
        _validate_feeds(spark, data_dir)
        .groupBy("feed", col("received_at").cast("date").alias("received_on"))
        .agg(
            F.sum("deliveries").alias("delivered"),
            (F.sum("deliveries") - row_count).alias("repeats"),
            count_if(outcome == INVALID).alias("invalid_rows"),
            count_if(outcome == ORPHAN).alias("orphan_rows"),
            count_if(outcome == VALID).alias("sound_rows"),
            percentage(count_if(outcome != VALID), row_count).alias("fault_percentage"),
        )
    )


def _get_raw_value_columns(rule: ValidationRule) -> list[Column]:
    return [col(rule.field.name).alias("value")]


def _find_violations(
    spark: SparkSession,
    data_dir: str,
    violation_types: Collection[ViolationType],
    column: str | None = None,
    details: Callable[[ValidationRule], list[Column]] = _get_raw_value_columns,
) -> DataFrame:
    """Return one row per feed row and violated rule, scanning each feed once."""

    def build_violation_struct(rule: ValidationRule) -> Column:
        column_name = lit(rule.field.name).alias("column_name")
        return when(rule.broken(), struct(column_name, *details(rule)))

    source = DataFolder(spark, data_dir)
    violation_dfs = []
    for feed in FEEDS:
        violation_structs = [
            build_violation_struct(rule)
            for rule in validation.rules(feed)
            if rule.fault in violation_types and column in (None, rule.field.name)
        ]
        if violation_structs:
            exploded = inline(array(*violation_structs))
            df = source.read(feed.name).select(
                lit(feed.name).alias("feed"), "seq", exploded
            )
            violation_dfs.append(df.where(isnotnull("column_name")))
    return union_all(violation_dfs).distinct()


def _find_key_conflicts(source: DataFolder, table: Table, column: str) -> DataFrame:
    feed = table.feed()
    value = validation.cast_field(feed.field(column)).alias("value")
    incoming_keys = source.read(feed.name).select("seq", value).dropna()
    stored_keys = source.read(table.name).select(col(column).alias("value")).dropna()
    is_conflict = col("in_stored") | (col("first_seq") < col("seq"))
    # Join back only the keys that appear in the feed and whose last occurrence is a conflict.
    conflicting_keys = (
        union_all([incoming_keys, stored_keys])
        .groupBy("value")
        .agg(
            bool_or(isnull("seq")).alias("in_stored"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("seq"),
        )
        .where(isnotnull("seq") & is_conflict)
        .drop("seq")
    )
    return (
        salted_join(
            incoming_keys.distinct(), conflicting_keys, "value", like=incoming_keys
        )
        .where(is_conflict)
        .withColumns({"feed": lit(feed.name), "column_name": lit(column)})
        .select(*_LOCATION_COLUMNS, "in_stored", "first_seq")
    )


def _find_unknown_references(source: DataFolder, parent: Table) -> DataFrame:
    def read_foreign_keys(feed: Feed) -> DataFrame:
        keys = validation.extract_foreign_keys(
            source.read(feed.name), feed, parent.name
        )
        return keys.withColumn("feed", lit(feed.name))

    child_feeds = [
        feed for feed in FEEDS if parent.name in validation.get_parent_tables(feed)
    ]
    foreign_keys = union_all(map(read_foreign_keys, child_feeds))
    orphans = materialize(validation.find_orphans(foreign_keys, source, parent.name))
    pending_keys = source.read(parent.feed().name).select(
        col(parent.key).alias("value"), lit(True).alias("pending")
    )
    flagged = salted_join(orphans, pending_keys.distinct(), "value", "left")
    return flagged.fillna({"pending": False}).select(
        *_LOCATION_COLUMNS, "value", "pending"
    )


def _validate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    source = DataFolder(spark, data_dir)
    return union_all(
        validation.screen(source.read(feed.name), feed, source).select(
            lit(feed.name).alias("feed"),
            "seq",
            "received_at",
            "deliveries",
            "outcome",
            "reasons",
        )
        for feed in FEEDS
    )
