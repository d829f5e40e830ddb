"""As-of (point-in-time) join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from roadledger.operators.frames import union_all
from roadledger.operators.ordered import OrderedGroups, latest


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    left_order: tuple[str, str],
    right_order: tuple[str, str],
    columns: Sequence[str],
) -> DataFrame:
    """Add `columns` from the latest right row with the same key at or before each left row's time.

    The columns are null if there is no match, or if the left key or time is null. Both inputs are
    unioned into one timeline per key and the right values are forward-filled, which avoids
    generating candidate row pairs.

    Args:
        left_order: The left time and id columns. The id allows splitting a hot key's tied rows.
        right_order: The right time and id columns. Ties on time go to the highest id.
    """

    def to_timeline(df: DataFrame, order_cols: tuple[str, str], side: str) -> DataFrame:
        time_col, id_col = order_cols
        return df.select(
            col(on).alias("_key"),
            col(time_col).alias("_time"),
            lit(side == "_left").alias("_is_left"),
            col(id_col).alias("_id"),
            struct(*(left.columns if side == "_left" else columns)).alias(side),
        )

    valid_right = right.dropna(subset=[on, right_order[0]])
    timeline = union_all(
        [
            to_timeline(left, left_order, "_left"),
            to_timeline(valid_right, right_order, "_right"),
        ]
    )
    groups = OrderedGroups.of(timeline, ["_key"], ["_time", "_is_left", "_id"])
    matched = groups.annotate(_match=latest(col("_right"))).rows
    return matched.where("_is_left").select("_left.*", "_match.*")
