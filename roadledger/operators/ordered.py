"""Skew-resistant window functions.

A Spark window processes each group in one task, so a key with a third of the rows would dominate
the job's runtime. This module range-partitions each hot group into consecutive slices. The window
runs within each slice, and one summary row per slice carries the result across slice boundaries:

    ledger = OrderedGroups.of(fine, ["driver_id"], ["fine_id"])
    ledger.annotate(points_so_far=running_total(F.col("points"))).rows

All rows are shuffled once, as for a plain window. Only the hot groups are read a second time, for
their summaries, and there are only as many summaries as slices (see `operators.skew`).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from roadledger.operators.skew import (
    HOT_KEY_COL,
    join_hot_keys,
    describe_hot_keys,
    get_min_slice_rows,
    get_max_slices,
)

_SLICE = "_slice"
_BOUNDARIES = "_cuts"

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into four steps so that it can be evaluated per slice.

    Attributes:
        within: Evaluates the function over the ordered rows of one slice.
        summary: Aggregates one slice. Receives the sort key as a single column.
        across: Computes the other slices' contribution from the group's ordered summaries.
        combine: Merges the results of `within` and `across` into the final value.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def running_total(value: Column) -> WindowMeasure:
    """Return the cumulative sum up to and including the current row. Nulls count as 0."""
    amount = coalesce(value, lit(0))
    return WindowMeasure(
        within=lambda window: F.sum(amount).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        summary=lambda sort_key: F.sum(amount),
        across=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=lambda within, across: within + coalesce(across, lit(0)),
    )


def row_number() -> WindowMeasure:
    """Return the 1-based row number within the group, as a long."""
    return running_total(lit(1))


def latest(value: Column) -> WindowMeasure:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return WindowMeasure(
        within=lambda window: last(value, True).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        ),
        summary=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        across=lambda summary, window: last(summary, True).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
    )


def preceding_max(value: Column) -> WindowMeasure:
    """Return the maximum value over the preceding rows."""
    return WindowMeasure(
        within=lambda window: F.max(value).over(window.rowsBetween(*_PRECEDING_FRAME)),
        summary=lambda sort_key: F.max(value),
        across=lambda summary, window: F.max(summary).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=greatest,
    )


def lag_struct(*columns: str) -> WindowMeasure:
    """Return a struct of the previous row's columns, or null for a group's first row."""
    value = struct(*columns)
    return WindowMeasure(
        within=lambda window: lag(value).over(window),
        summary=lambda sort_key: max_by(value, sort_key),
        across=lambda summary, window: lag(summary).over(window),
    )


def lead_struct(*columns: str) -> WindowMeasure:
    """Return a struct of the next row's columns, or null for a group's last row."""
    value = struct(*columns)
    return WindowMeasure(
        within=lambda window: lead(value).over(window),
        summary=lambda sort_key: min_by(value, sort_key),
        across=lambda summary, window: lead(summary).over(window),
    )


def group_aggregate(
    agg_func: Callable[[Column], Column], value: Column
) -> WindowMeasure:
    """Apply `F.sum`, `F.min` or `F.max` over all rows of the group."""
    return WindowMeasure(
        within=lambda window: agg_func(value).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        summary=lambda sort_key: agg_func(value),
        across=lambda summary, window: agg_func(summary).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda within, across: coalesce(across, within),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows partitioned by `keys` and sorted ascending by `order`, nulls first.

    Chained calls to `annotate` and `where` share one shuffle.
    """

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Detect the hot groups and choose their slice boundaries.

        This eagerly counts and samples the key and order columns, so materialize `df` if they are
        expensive to compute. Rows that tie on `order` stay in one slice, in arbitrary order.
        Without keys, all rows form one group, which is sliced with no minimum slice size.
        """
        min_slice_rows = get_min_slice_rows(df.sparkSession) if keys else 1
        sorted_samples = sort_array(collect_list(_sort_key(order)))

        def select_boundaries(step: int) -> Column:
            return F.filter(
                sorted_samples, lambda _, i: (i > 0) & (i % step == 0)
            ).alias(_BOUNDARIES)

        hot_keys = describe_hot_keys(
            df.select(*keys, *order), keys, select_boundaries, min_slice_rows
        )
        if hot_keys is None:
            return cls(df, keys, order)
        if keys:
            with_boundaries = join_hot_keys(df, hot_keys, keys)
        else:
            with_boundaries = df.withColumns(
                {name: hot_keys.select(name).scalar() for name in hot_keys.columns}
            )
        return cls(_add_slice_id(with_boundaries, order), keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.frame.drop(HOT_KEY_COL, _SLICE)

    def where(self, condition: Column) -> OrderedGroups:
        return replace(self, frame=self.frame.where(condition))

    def annotate(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one new column for each measure."""
        slice_cols = [HOT_KEY_COL, _SLICE] if _SLICE in self.frame.columns else []
        window = Window.partitionBy(*self.keys, *slice_cols).orderBy(*self.order)
        df = self.frame.withColumns(
            {name: m.within(window) for name, m in measures.items()}
        )
        if slice_cols:
            across = col("_across")
            combined = {
                name: m.combine(col(name), across[name]) for name, m in measures.items()
            }
            with_carries = df.join(
                broadcast(self._carries(measures)), slice_cols, "left"
            )
            df = with_carries.withColumns(combined).drop("_across")
        return replace(self, frame=df)

    def _carries(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Return one row per slice of a hot group, with the contribution of its other slices."""
        sort_key = struct(*self.order)
        summary_window = Window.partitionBy(HOT_KEY_COL).orderBy(_SLICE)
        across = [
            m.across(col(name), summary_window).alias(name)
            for name, m in measures.items()
        ]
        return (
            self.frame.where(isnotnull(HOT_KEY_COL))
            .groupBy(HOT_KEY_COL, _SLICE)
            .agg(
                *(
                    measure.summary(sort_key).alias(name)
                    for name, measure in measures.items()
                )
            )
            .select(HOT_KEY_COL, _SLICE, struct(*across).alias("_across"))
        )


def _sort_key(order: Sequence[str]) -> Column:
    """Build one sort key. A single column needs no struct, as its nulls fall in the first slice."""
    return col(order[0]) if len(order) == 1 else struct(*order)


def _add_slice_id(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's slice ID: the number of boundaries at or before its sort key.

    The binary search is unrolled to stay in generated code. It uses bitwise OR instead of
    addition, since Spark checks every addition for overflow.
    """
    sort_key = _sort_key(order)
    slice_id = col(_SLICE)
    df = df.withColumn(_SLICE, lit(0))
    for bit in reversed(range(get_max_slices(df.sparkSession).bit_length())):
        step = 1 << bit
        reaches_boundary = get(_BOUNDARIES, slice_id.bitwiseOR(step - 1)) <= sort_key
        df = df.withColumn(
            _SLICE, slice_id.bitwiseOR(when(reaches_boundary, step).otherwise(0))
        )
    # The optimizer traces a join key back through every projection, doubling the expression each
    # time. It stops at a generator, so `explode` acts as an optimization barrier.
    return df.drop(_BOUNDARIES).withColumn(_SLICE, explode(array(slice_id)))
