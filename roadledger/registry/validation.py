"""Validate feeds against the constraints declared in `roadledger.schema`.

A feed row is invalid if it violates a row-level constraint, an orphan if it references a parent
that doesn't exist, and valid otherwise. Unique keys are enforced by the loaders, since uniqueness
only applies among valid rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sort_array,
    when,
)

from roadledger.functions.conversion import (
    empty_to_null,
    is_number,
    to_iso_date,
    parse_rounded_integer,
)
from roadledger.functions.text import matches
from roadledger.operators.frames import concat_matching_names, union_all
from roadledger.schema import (
    DATE,
    DEFAULT_MARKER,
    RELATIONS,
    Feed,
    Field,
    Relation,
    Subtype,
    Table,
)
from roadledger.sources.tables import TableSource

INVALID = "invalid"
ORPHAN = "orphan"
VALID = "sound"

UNKNOWN_PARENT = "unknown_parent"

# A parent row with a value in this column is only visible to feed rows with a higher `seq`.
ACCEPTED_AT = "_accepted_at"


class ViolationType(StrEnum):
    """The types of row-level constraint violation."""

    MISSING = "missing"
    NOT_A_DATE = "not_a_date"
    NOT_A_NUMBER = "not_a_number"
    TOO_MANY_DIGITS = "too_many_digits"
    NEGATIVE = "negative"
    TOO_LONG = "too_long"
    NOT_ALLOWED = "not_allowed"
    MALFORMED = "malformed"
    WRONG_SUBTYPE = "wrong_subtype"


@dataclass(frozen=True)
class ValidationRule:
    """A check for one violation type on one field of a feed or table."""

    relation: Relation
    field: Field
    fault: ViolationType

    def broken(self) -> Column:
        """Return a predicate that is true if a raw row violates the rule, else false or null."""
        field, text = self.field, raw_value(self.field)
        match self.fault:
            case ViolationType.MISSING:
                return _null_unless_applicable(field, isnull(text))
            case ViolationType.NOT_A_DATE:
                return cast_failed(field)
            case ViolationType.NOT_A_NUMBER:
                return ~is_number(_value_or_default(field))
            case ViolationType.TOO_MANY_DIGITS:
                return is_number(text) & isnull(cast_field(field))
            case ViolationType.NEGATIVE:
                return cast_field(field) < 0
            case ViolationType.TOO_LONG:
                return octet_length(text) > field.max_bytes
            case ViolationType.NOT_ALLOWED:
                return ~text.isin(*field.allowed)
            case ViolationType.MALFORMED:
                return ~matches(text, field.pattern)
            case ViolationType.WRONG_SUBTYPE:
                return violates_subtype(self.relation.subtype)


def raw_value(field: Field) -> Column:
    """Return the field's raw string, or null if it is empty or doesn't apply to the row."""
    return _null_unless_applicable(field, empty_to_null(field.name))


def cast_field(field: Field) -> Column:
    """Cast the field to its declared type, returning null if the cast fails."""
    if field.digits is not None:
        return parse_rounded_integer(_value_or_default(field), field.digits).cast(
            field.type
        )
    return to_iso_date(raw_value(field)) if field.type == DATE else raw_value(field)


def cast_failed(field: Field) -> Column:
    """Check whether the field has a value that can't be cast to its declared type."""
    return isnotnull(raw_value(field)) & isnull(cast_field(field))


def cast_feed_columns(rows: DataFrame, feed: Feed) -> DataFrame:
    """Cast the feed's fields to their declared types. Other columns are unchanged."""
    return rows.withColumns({field.name: cast_field(field) for field in feed.fields})


def conform_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Align typed rows to the table's schema, like a SQL INSERT with a column list.

    An omitted column takes its default, or null. Explicit nulls are preserved.
    """
    if unknown_columns := set(rows.columns) - set(table.columns):
        raise ValueError(f"{table.name} has no column {sorted(unknown_columns)}")
    defaults = {
        f.name: lit(f.default) for f in table.fields if f.name not in rows.columns
    }
    with_defaults = rows.withColumns(defaults)
    return with_defaults.select(
        *(col(field.name).cast(field.type) for field in table.fields)
    )


def rules(relation: Relation) -> list[ValidationRule]:
    """Return all row-level validation rules for the relation."""
    return [
        ValidationRule(relation, field, violation)
        for field in relation.fields
        for violation in _possible_violations(field, relation.subtype)
    ]


def is_present(column: str) -> Column:
    """Check that the column is neither null nor empty, whether or not it can be cast."""
    return isnotnull(empty_to_null(col(column).cast("string")))


def violates_subtype(subtype: Subtype) -> Column:
    """Check whether a row lacks a value that its subtype requires, or has one that it forbids."""
    row_type = col(subtype.type_column)
    presence_checks = [is_present(name) for name in subtype.columns]
    missing_required = (row_type == subtype.having) & ~reduce(and_, presence_checks)
    return missing_required | (
        (row_type == subtype.lacking) & reduce(or_, presence_checks)
    )


def extract_foreign_keys(rows: DataFrame, feed: Feed, parent: str) -> DataFrame:
    """Return the distinct foreign keys to `parent` as (`seq`, `column_name`, `value`) rows."""
    return _unpivot_keys(_select_foreign_key_columns(rows, feed, parent).distinct())


def get_parent_tables(feed: Feed) -> list[str]:
    """Return the tables referenced by the feed's foreign keys."""
    return sorted({field.parent for field in feed.fields if field.parent})


def find_orphans(
    foreign_keys: DataFrame, parents: TableSource, parent: str
) -> DataFrame:
    """Return the rows whose `value` has no matching key in the parent table.

    Both sides get a new shuffle for this join, so Spark splits skewed partitions automatically.
    """
    parent_rows = parents.read(parent)
    join_condition = col("value") == col(RELATIONS[parent].key)
    if ACCEPTED_AT in parent_rows.columns:
        join_condition &= isnull(ACCEPTED_AT) | (col(ACCEPTED_AT) < col("seq"))
    return foreign_keys.join(parent_rows, join_condition, "left_anti")


def screen(rows: DataFrame, feed: Feed, parents: TableSource) -> DataFrame:
    """Validate a feed, returning one raw row per `seq` plus `deliveries`, `outcome` and `reasons`.

    `reasons` is a comma-separated list of `column:violation`. Only the foreign keys are joined to
    the parent tables, which avoids reshuffling full rows for each referenced parent.
    """
    violations = concat_matching_names(
        {f"{rule.field.name}:{rule.fault}": rule.broken() for rule in rules(feed)}
    )
    deduplicated = rows.groupBy(*feed.schema.names).agg(count("*").alias("deliveries"))
    flagged = _flag_orphans(
        deduplicated.withColumn("_faults", violations), rows, feed, parents
    )

    row_violations = empty_to_null("_faults")
    outcome = when(isnotnull(row_violations), INVALID).when(
        isnotnull("_orphans"), ORPHAN
    )
    reasons = concat_ws(",", row_violations, "_orphans")
    validated = flagged.withColumns(
        {"outcome": outcome.otherwise(VALID), "reasons": reasons}
    )
    return validated.drop("_faults", "_orphans")


def sound_rows(validated: DataFrame, feed: Feed) -> DataFrame:
    """Return `seq` and the typed fields of the rows that passed validation."""
    return cast_feed_columns(validated.where(col("outcome") == VALID), feed).select(
        "seq", *feed.columns
    )


def _select_foreign_key_columns(rows: DataFrame, feed: Feed, parent: str) -> DataFrame:
    return rows.select(
        "seq", *(field.name for field in feed.fields if field.parent == parent)
    )


def _unpivot_keys(keys: DataFrame) -> DataFrame:
    unpivoted = keys.unpivot("seq", keys.columns[1:], "column_name", "value")
    return unpivoted.where(col("value") != "")


def _flag_orphans(
    rows: DataFrame, raw_rows: DataFrame, feed: Feed, parents: TableSource
) -> DataFrame:
    if not get_parent_tables(feed):
        return rows.withColumn("_orphans", lit(None).cast("string"))
    # `collect_set` deduplicates the reasons, so no shuffle is needed to drop duplicate rows first.
    unmatched_keys = union_all(
        find_orphans(
            _unpivot_keys(_select_foreign_key_columns(raw_rows, feed, parent)),
            parents,
            parent,
        )
        for parent in get_parent_tables(feed)
    )
    reasons = sort_array(collect_set(concat("column_name", lit(f":{UNKNOWN_PARENT}"))))
    orphans = unmatched_keys.groupBy("seq").agg(
        concat_ws(",", reasons).alias("_orphans")
    )
    return rows.join(orphans, "seq", "left")


def _possible_violations(field: Field, subtype: Subtype | None) -> list[ViolationType]:
    constraints = {
        ViolationType.MISSING: field.required,
        ViolationType.NOT_A_DATE: field.type == DATE,
        ViolationType.NOT_A_NUMBER: field.digits,
        ViolationType.TOO_MANY_DIGITS: field.digits,
        ViolationType.NEGATIVE: field.non_negative,
        ViolationType.TOO_LONG: field.max_bytes,
        ViolationType.NOT_ALLOWED: field.allowed,
        ViolationType.MALFORMED: field.pattern,
        ViolationType.WRONG_SUBTYPE: subtype and subtype.type_column == field.name,
    }
    return [violation for violation, declared in constraints.items() if declared]


def _value_or_default(field: Field) -> Column:
    text = raw_value(field)
    if field.default is None:
        return text
    return when(text == DEFAULT_MARKER, str(field.default)).otherwise(text)


def _null_unless_applicable(field: Field, value: Column) -> Column:
    if field.only_when is None:
        return value
    column, expected = field.only_when
    return when(col(column) == expected, value)
