"""Weighted PageRank for a fixed number of iterations.

A node's score is the sum of its incoming contributions plus a shared base score, which normalizes
the scores to sum to 1. The base score is stored as a virtual node, so each iteration is a single
join and aggregation, with no global total to collect and broadcast in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
    zeroifnull,
)

from roadledger.operators.skew import repeated_joins
from roadledger.runtime.scratch import materialize, materialize_with_count

_BASE_NODE_ID = -1
_CHECKPOINT_INTERVAL = 5


def pagerank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute PageRank over directed edges (`source`, `target`). Duplicate edges add weight.

    Returns (`node`, `incoming`, `outgoing`, `score`). Scores are initialized uniformly, and a
    dangling node (one without outgoing edges) distributes its score across all nodes.
    """
    weighted_edges = materialize(
        edges.groupBy("source", "target").agg(count("*").alias("weight"))
    )
    # Iterations shuffle numeric IDs instead of names. Materializing keeps the IDs stable.
    indexed_nodes = _compute_degrees(weighted_edges).withColumn(
        "id", monotonically_increasing_id()
    )
    nodes, node_count = materialize_with_count(indexed_nodes)
    node_cols = ["node", "incoming", "outgoing"]
    if not node_count:
        return nodes.select(*node_cols, lit(0.0).alias("score"))

    is_base = col("id") == _BASE_NODE_ID
    uniform_score = when(is_base, 1 / node_count).otherwise(0.0)
    ranks = edges.sparkSession.range(_BASE_NODE_ID, 0, numPartitions=1).withColumn(
        "value", uniform_score
    )
    factors = materialize(
        _compute_transition_factors(weighted_edges, nodes, damping, node_count)
    )
    with repeated_joins(factors, "id") as join_factors:
        for iteration in range(1, iterations + 1):
            contributions = join_factors(ranks).groupBy(col("to").alias("id"))
            sums = contributions.agg(F.sum(col("factor") * col("value")).alias("value"))
            ranks = sums.withColumn("value", col("value") + uniform_score)
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                ranks = materialize(ranks)

    score = ranks.where(is_base).select("value").scalar() + zeroifnull("value")
    return nodes.join(ranks, "id", "left").select(*node_cols, score.alias("score"))


def _compute_degrees(weighted_edges: DataFrame) -> DataFrame:
    weight, zero = col("weight"), lit(0)
    endpoints = weighted_edges.select("target", weight, zero).union(
        weighted_edges.select("source", zero, weight)
    )
    return (
        endpoints.toDF("node", "incoming", "outgoing")
        .groupBy("node")
        .agg(F.sum("incoming").alias("incoming"), F.sum("outgoing").alias("outgoing"))
    )


def _compute_transition_factors(
    weighted_edges: DataFrame, nodes: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Compute the fraction (`factor`) of node `id`'s value passed to node `to` per iteration.

    The cube's subtotals become the base node's rows: the base score propagates along every edge
    and is reduced by the total flow divided by the node count.
    """
    source_nodes = nodes.select(col("node").alias("source"), "id", "outgoing")
    target_nodes = nodes.select(col("node").alias("target"), col("id").alias("to"))
    flow = col("flow")
    return (
        weighted_edges.join(source_nodes, "source")
        .join(target_nodes, "target")
        .cube("id", "to")
        .agg(F.sum(damping * col("weight") / col("outgoing")).alias("flow"))
        .withColumn("factor", when(isnull("to"), -flow / node_count).otherwise(flow))
        .fillna(_BASE_NODE_ID, ["id", "to"])
        .drop("flow")
    )
