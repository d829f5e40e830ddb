"""Conflict resolution that emulates row-by-row inserts under two unique constraints.

A row is accepted if no earlier accepted row has either of its keys. Rejected rows reserve no keys.
Given (A, 1), (B, 1), (B, 2), the first and third are accepted. A row's outcome can therefore depend
on an arbitrarily long chain of conflicts, which a window over either key cannot resolve.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)

from roadledger.operators.components import connected_components
from roadledger.operators.frames import union_all
from roadledger.operators.ordered import OrderedGroups, row_number
from roadledger.operators.skew import get_max_slices, get_max_task_rows
from roadledger.runtime.scratch import materialize


def resolve_key_conflicts(
    claims: DataFrame,
    existing_keys: DataFrame,
    order_col: str,
    key: str,
    other_key: str,
) -> DataFrame:
    """Return the accepted rows of `claims`, with only the order and key columns.

    `order_col` must be unique and `key` must be non-null. A null `other_key` never conflicts. Keys
    in `existing_keys` are treated as already in use.

    Rows that come first on both keys, including all conflict-free rows, are accepted immediately,
    and rows that conflict with them are rejected. The remaining conflict chains are distributed
    across tasks and replayed in order, with a bounded number of rows per task in each pass, until
    all are resolved.
    """
    columns = (order_col, key, other_key)
    pending = materialize(
        _filter_unblocked_claims(claims.select(*columns), existing_keys, key, other_key)
    )
    accepted_dfs = [materialize(_get_first_on_both_keys(pending, *columns))]
    while True:
        pending = materialize(
            _filter_unblocked_claims(pending, accepted_dfs[-1], key, other_key)
        )
        if pending.isEmpty():
            return union_all(accepted_dfs).select(*columns)
        accepted_dfs.append(
            materialize(
                _resolve_batches_in_order(
                    _assign_independent_batches(pending, *columns), *columns
                )
            )
        )


def _filter_unblocked_claims(
    claims: DataFrame, existing_keys: DataFrame, key: str, other_key: str
) -> DataFrame:
    """Return claims whose keys are both unused. Null keys bypass the join to avoid skew."""
    single_key_rows = claims.where(isnull(other_key))
    two_key_rows = claims.where(isnotnull(other_key)).join(
        existing_keys, other_key, "left_anti"
    )
    return single_key_rows.unionByName(two_key_rows).join(
        existing_keys, key, "left_anti"
    )


def _get_first_on_both_keys(
    claims: DataFrame, order_col: str, key: str, other_key: str
) -> DataFrame:
    min_order = F.min(order_col).alias(order_col)
    first_by_key = claims.groupBy(key).agg(
        min_order, min_by(other_key, order_col).alias(other_key)
    )
    first_by_other_key = (
        claims.where(isnotnull(other_key)).groupBy(other_key).agg(min_order)
    )
    first_by_both_keys = first_by_key.where(isnotnull(other_key)).join(
        first_by_other_key, order_col, "left_semi"
    )
    return first_by_key.where(isnull(other_key)).unionByName(first_by_both_keys)


def _assign_independent_batches(
    claims: DataFrame, order_col: str, key: str, other_key: str
) -> DataFrame:
    """Assign `_batch` so that batches share no keys, and keep the earliest rows of each batch.

    These rows never depend on later ones, so the rest can be deferred to the next pass.
    """
    spark = claims.sparkSession
    # Each claim is an edge between its keys. A hash collision only puts keys in the same batch.
    node = xxhash64(key)
    other_node = xxhash64(other_key, when(isnull(other_key), col(key)))
    components = connected_components(
        claims.select(node.alias("a"), other_node.alias("b"))
    )
    node_batches = components.select(
        "node", pmod("component", lit(get_max_slices(spark))).alias("_batch")
    )
    batched = materialize(claims.join(node_batches, node == col("node")))
    ranked = (
        OrderedGroups.of(batched, ["_batch"], [order_col])
        .annotate(_place=row_number())
        .rows
    )
    return ranked.where(col("_place") <= get_max_task_rows(spark))


def _resolve_batches_in_order(
    batches: DataFrame, order_col: str, key: str, other_key: str
) -> DataFrame:
    columns = [order_col, key, other_key]

    def resolve_batch(batch: pa.Table) -> pa.Table:
        rows = batch.select(columns).sort_by(order_col)
        used_keys = set()
        used_other_keys = set()
        accepted_mask = []
        for value, other_value in zip(
            rows[key].to_pylist(), rows[other_key].to_pylist()
        ):
            is_accepted = value not in used_keys and (
                other_value is None or other_value not in used_other_keys
            )
            accepted_mask.append(is_accepted)
            if is_accepted:
                used_keys.add(value)
                used_other_keys.add(other_value)
        return rows.filter(pa.array(accepted_mask, pa.bool_()))

    return batches.groupBy("_batch").applyInArrow(
        resolve_batch, batches.select(columns).schema
    )
