"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, date_add, lit, when
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are eliminated."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in fields
    ]
    return spark.range(1).select(null_columns).limit(0)


def create_date_range(
    spark: SparkSession, start_date: date, end_date: date, output_col: str
) -> DataFrame:
    """Return one row per day from `start_date` to `end_date` inclusive, in `output_col`."""
    offsets = spark.range(0, (end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias(output_col)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in order, or '' if none is true."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def apply_deltas(df: DataFrame, deltas: DataFrame, key: str, column: str) -> DataFrame:
    """Increment `column` by the per-key sum of the same column in `deltas`.

    Rows without a delta are unchanged, nulls stay null, and deltas for unmatched keys are ignored.
    """
    delta_totals = deltas.groupBy(key).agg(F.sum(column).alias("_delta"))
    updated_value = col(column) + coalesce("_delta", lit(0))
    return (
        df.join(delta_totals, key, "left")
        .withColumn(column, updated_value)
        .select(df.columns)
    )
