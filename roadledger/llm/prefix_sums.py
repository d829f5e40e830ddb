"""Global prefix sums using only DataFrame operations and no single-partition sort of the table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id, struct, zeroifnull

from roadledger.runtime.scratch import materialize

_RANGE, _CARRIED = "_range", "_carried"
_PRECEDING_ROWS = (Window.unboundedPreceding, -1)


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str | Column], **value_cols: Column
) -> DataFrame:
    """Add an exclusive prefix sum for each value column. The `order_by` keys must be unique.

    Rows are range-partitioned and materialized so that downstream tasks see the same boundaries.
    Only one row per range is broadcast, and there are no more ranges than shuffle partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn(_RANGE, spark_partition_id())
    )
    preceding_ranges = Window.orderBy(_RANGE).rowsBetween(*_PRECEDING_ROWS)
    offset_cols = [
        F.sum(F.sum(value)).over(preceding_ranges).alias(name)
        for name, value in value_cols.items()
    ]
    range_offsets = partitioned.groupBy(_RANGE).agg(
        struct(*offset_cols).alias(_CARRIED)
    )
    preceding_rows = (
        Window.partitionBy(_RANGE).orderBy(*order_by).rowsBetween(*_PRECEDING_ROWS)
    )
    sums = {
        name: zeroifnull(col(_CARRIED)[name])
        + zeroifnull(F.sum(value).over(preceding_rows))
        for name, value in value_cols.items()
    }
    return (
        partitioned.join(broadcast(range_offsets), _RANGE)
        .withColumns(sums)
        .drop(_RANGE, _CARRIED)
    )
