"""Sweep-line algorithms for merging and counting intervals without range joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, isnull, lit, struct

from roadledger.operators.frames import union_all
from roadledger.operators.ordered import (
    OrderedGroups,
    lead_struct,
    preceding_max,
    running_total,
    group_aggregate,
)
from roadledger.runtime.scratch import materialize


def merge_intervals(intervals: DataFrame, key: str, max_gap: Column) -> DataFrame:
    """Merge intervals with the same key that overlap or are at most `max_gap` apart.

    Input and output share the columns `key`, `first` and `last` (both inclusive) and `weight`,
    which is summed. The output can therefore be merged incrementally with later intervals.
    """
    start = col("first")
    end = col("last")
    weight = col("weight")
    by_start = materialize(
        intervals.groupBy(key, "first").agg(
            F.max(end).alias("last"), F.sum(weight).alias("weight")
        )
    )
    merged_starts = (
        OrderedGroups.of(by_start, [key], ["first"])
        .annotate(
            reached=preceding_max(end),
            through=running_total(weight),
            final=group_aggregate(F.max, end),
            total=group_aggregate(F.sum, weight),
        )
        .where(isnull("reached") | (start > col("reached") + max_gap))
        .annotate(next=lead_struct("reached", "through", "weight"))
        .rows
    )
    cumulative_weight_at_end = coalesce(
        col("next.through") - col("next.weight"), "total"
    )
    return merged_starts.select(
        key,
        start,
        coalesce("next.reached", "final").alias("last"),
        (cumulative_weight_at_end - (col("through") - weight)).alias("weight"),
    )


def count_covering_intervals(
    points: DataFrame,
    intervals: DataFrame,
    key: str,
    position: Column,
    point_id_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, the number of intervals with the same key that contain each point.

    Intervals are integer ranges from `first` to `last`, both inclusive.
    """
    start_event = struct(col("first").alias("_at"), lit(1).alias("_change"))
    end_event = struct((col("last") + 1).alias("_at"), lit(-1).alias("_change"))
    deltas = materialize(
        intervals.where(col("first") <= col("last"))
        .select(key, inline(array(start_event, end_event)))
        .groupBy(key, "_at")
        .agg(F.sum("_change").alias("_change"))
    )
    timeline = union_all([points.withColumn("_at", position), deltas])
    # Each position has at most one delta. Its id is null, so it sorts before the points there.
    groups = OrderedGroups.of(timeline, [key], ["_at", point_id_col])
    with_counts = groups.annotate(**{output_col: running_total(col("_change"))}).rows
    return with_counts.where(isnull("_change")).select(*points.columns, output_col)
