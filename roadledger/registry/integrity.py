"""Check stored rows against the declared validation rules.

Parquet enforces no constraints, so a table written without going through the loaders may violate
any of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
    zeroifnull,
)

from roadledger.operators.frames import union_all
from roadledger.registry.validation import (
    UNKNOWN_PARENT,
    ViolationType,
    ValidationRule,
    rules,
    find_orphans,
)
from roadledger.schema import TEXT, Field, Table
from roadledger.sources.tables import TableSource

REPEATED = "repeated"

# Cast failures cannot occur in columns that are already typed.
_CONVERSION_FAULTS = (ViolationType.NOT_A_DATE, ViolationType.NOT_A_NUMBER)


def count_violations(source: TableSource, table: Table) -> DataFrame:
    """Count the violations of each of the table's rules, as (`column_name`, `rule`, `violations`).

    For uniqueness rules, n rows with the same value count as n - 1 violations.
    """
    df = source.read(table.name)
    rule_aggs = [
        _build_violation_struct(
            rule.field, rule.fault.value, count_if(_violates_rule(rule))
        )
        for rule in rules(table)
        if rule.fault not in _CONVERSION_FAULTS
    ]
    violation_dfs = [
        df.agg(array(*rule_aggs).alias("lines")).select(explode("lines").alias("line"))
    ]
    for field in table.fields:
        if field.unique or field.generated:
            duplicate_count = F.sum(col("count") - 1)
            violation_dfs.append(
                _count_by_value(df, field).agg(
                    _build_violation_struct(field, REPEATED, duplicate_count)
                )
            )
        if field.parent:
            orphans_df = find_orphans(_count_by_value(df, field), source, field.parent)
            violation_dfs.append(
                orphans_df.agg(
                    _build_violation_struct(field, UNKNOWN_PARENT, F.sum("count"))
                )
            )
    return union_all(violation_dfs).select("line.*")


def _violates_rule(rule: ValidationRule) -> Column:
    field, value = rule.field, col(rule.field.name)
    if field.type == TEXT:
        return rule.broken()
    if rule.fault == ViolationType.TOO_MANY_DIGITS:
        return ~value.between(1 - 10**field.digits, 10**field.digits - 1)
    return value < 0 if rule.fault == ViolationType.NEGATIVE else isnull(value)


def _count_by_value(df: DataFrame, field: Field) -> DataFrame:
    return df.groupBy(col(field.name).alias("value")).count().where(isnotnull("value"))


def _build_violation_struct(
    field: Field, rule_name: str, violation_count: Column
) -> Column:
    return struct(
        lit(field.name).alias("column_name"),
        lit(rule_name).alias("rule"),
        zeroifnull(violation_count).alias("violations"),
    ).alias("line")
