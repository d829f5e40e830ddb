"""Frequent itemset mining with lift, using Spark's parallel FP-growth."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    lit,
    product,
    sort_array,
    try_divide,
)

from roadledger.runtime.scratch import materialize, materialize_with_count
from roadledger.runtime.session import shuffle_partitions


def frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_support: Fraction,
    min_baskets: int = 1,
) -> DataFrame:
    """Return the itemsets that meet both support thresholds, as (`items`, `baskets`, `lift`).

    `items` is sorted. `lift` is the itemset's observed support divided by its expected support if
    the items were independent. Infrequent items are dropped before baskets are collected, so basket
    size is bounded by the number of frequent items.
    """
    basket_items = materialize(df.select(basket_col, item_col).distinct())
    n_baskets = basket_items.select(basket_col).distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * n_baskets))
    frequent_items, n_frequent = materialize_with_count(
        basket_items.groupBy(item_col)
        .agg(count("*").alias("alone"))
        .where(col("alone") >= min_count)
    )
    if n_frequent:
        baskets = (
            basket_items.join(frequent_items, item_col)
            .groupBy(basket_col)
            .agg(collect_list(item_col).alias("items"))
        )
        itemsets = _mine_itemsets(baskets.select("items"), min_count)
    else:
        itemsets = frequent_items.select(
            array(item_col).alias("items"), col("alone").alias("baskets")
        )

    expected_support = product(try_divide("alone", lit(n_baskets)))
    return (
        itemsets.withColumn(item_col, explode("items"))
        .join(frequent_items, item_col)
        .groupBy("items", "baskets")
        .agg((try_divide("baskets", lit(n_baskets)) / expected_support).alias("lift"))
    )


def _mine_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    baskets, n_baskets = materialize_with_count(baskets)
    # FP-growth rounds fractional support up to a count, so subtract 0.5 to get exactly `min_count`.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / n_baskets,
        numPartitions=shuffle_partitions(baskets.sparkSession),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets
    return itemsets.select(
        sort_array("items").alias("items"), col("freq").alias("baskets")
    )
