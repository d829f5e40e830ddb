"""Skew-resistant ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from roadledger.operators.ordered import (
    WindowMeasure,
    OrderedGroups,
    latest,
    row_number,
    lag_struct,
)


def rank_descending(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    id_col: str,
    output_col: str,
    **extra_measures: WindowMeasure,
) -> DataFrame:
    """Add the rank as `output_col`: 1 plus the number of rows in the group with a greater value.

    Args:
        value: A non-null numeric expression to rank by.
        id_col: A unique column, which lets a long run of ties be split across tasks.
        extra_measures: Additional measures over the same groups, computed in the same shuffle.
    """
    is_new_value = ~col("_value").eqNullSafe(col("_above._value"))
    return (
        OrderedGroups.of(df.withColumn("_value", -value), keys, ["_value", id_col])
        .annotate(_position=row_number(), _above=lag_struct("_value"), **extra_measures)
        .annotate(**{output_col: latest(when(is_new_value, col("_position")))})
        .rows.drop("_value", "_position", "_above")
    )
