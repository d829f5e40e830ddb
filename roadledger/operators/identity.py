"""Sequential id assignment in a given order, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from roadledger.operators.ordered import OrderedGroups, running_total


def assign_ids(
    df: DataFrame,
    order_col: str,
    after: Mapping[str, int],
    only: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add gapless sequential id columns, ordered by the unique column `order_col`.

    The ids are deterministic, so reruns and task retries produce the same values.

    Args:
        after: Maps each id column to the last id already in use.
        only: Maps an id column to a condition that selects the rows to number.
            All other rows get a null id.
    """
    if conflicting_cols := set(after) & set(df.columns):
        raise ValueError(
            f"ids are always generated, but the rows supply {sorted(conflicting_cols)}"
        )
    conditions = {name: lit(True) for name in after} | dict(only or {})
    counters = {name: running_total(conditions[name].cast("long")) for name in after}
    numbered = OrderedGroups.of(df, [], [order_col]).annotate(**counters).rows
    return numbered.withColumns(
        {
            name: when(conditions[name], col(name) + last_id)
            for name, last_id in after.items()
        }
    )
