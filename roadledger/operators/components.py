"""Connected components by iterative graph contraction.

Each pass merges every node into the node with the lowest hash in its neighbourhood. With a new hash
seed per pass, any graph loses a constant fraction of its nodes, so even a long chain needs only a
logarithmic number of passes, each over fewer edges than the last (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020). Iteration stops when no edges remain.

As in a partial aggregation, each task first combines the edges within a batch, so a node's
neighbourhood is its entire connected component in that batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from roadledger.operators.skew import salted_join, get_max_task_rows
from roadledger.runtime.scratch import materialize, materialize_result
from roadledger.runtime.workers import rebatch, ship_library


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) for each node in the undirected edge list (`a`, `b`).

    Each component is labelled by one of its nodes. `edges` is read twice, so materialize it first
    if it is expensive to compute.
    """
    return materialize_result(edges.sparkSession, lambda: _contract_and_label(edges))


def cluster_by_shared_keys(
    memberships: DataFrame, member_col: str, key: str
) -> DataFrame:
    """Cluster members transitively connected by shared keys, returning (`member_col`, `component`).

    Members that share no key are omitted. Each member is linked only to the smallest member with
    the same key, which gives the same connectivity as generating all pairs.
    """
    representatives = (
        memberships.groupBy(key)
        .agg(F.min(member_col).alias("b"), F.max(member_col).alias("_highest"))
        .where(col("b") != col("_highest"))
        .drop("_highest")
    )
    star_edges = salted_join(memberships, representatives, key).select(
        col(member_col).alias("a"), "b"
    )
    edges = materialize(star_edges.where(col("a") != col("b")).distinct())
    return connected_components(edges).withColumnRenamed("node", member_col)


def _contract_and_label(edges: DataFrame) -> DataFrame:
    levels = []
    for seed in count():
        node_mapping = materialize(_find_min_hash_neighbours(edges, seed))
        levels.append(node_mapping)
        edges = materialize(_contract_edges(edges, node_mapping))
        if edges.isEmpty():
            break

    labels = levels.pop()
    for level in reversed(levels):
        final_labels = labels.toDF("component", "_final")
        labels = level.join(final_labels, "component", "left").select(
            "node", coalesce("_final", "component").alias("component")
        )
    return labels


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ship_library(edges.sparkSession)
    max_batch_edges = get_max_task_rows(edges.sparkSession)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_label_components_locally, rebatch(batches, max_batch_edges))

    hashed_edges = edges.select(
        "a", "b", *(xxhash64(lit(seed), endpoint) for endpoint in "ab")
    )
    node_type = edges.schema["a"].dataType.simpleString()
    local_labels = hashed_edges.mapInArrow(
        label_batches, f"node {node_type}, lower {node_type}, hash long"
    )
    return local_labels.groupBy("node").agg(
        F.min(struct("hash", "lower"))["lower"].alias("component")
    )


def _label_components_locally(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Map each node in a batch of (a, b, hash(a), hash(b)) to its component's lowest-hash node."""
    endpoints = pa.concat_arrays(edges.columns[:2]).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    hashes = np.empty(len(endpoints.dictionary), np.int64)
    hashes[node_indices] = np.concatenate(edges.columns[2:])
    hash_order = np.argsort(hashes)
    a, b = np.argsort(hash_order)[node_indices].reshape(2, -1)

    parents = np.arange(len(hashes))
    while (parents[a] != parents[b]).any():
        np.minimum.at(
            parents,
            np.maximum(parents[a], parents[b]),
            np.minimum(parents[a], parents[b]),
        )
        while (parents[parents] != parents).any():
            parents = parents[parents]
    nodes = endpoints.dictionary.take(hash_order)
    return pa.record_batch(
        {
            "node": nodes,
            "lower": nodes.take(parents),
            "hash": hashes[hash_order][parents],
        }
    )


def _contract_edges(edges: DataFrame, node_mapping: DataFrame) -> DataFrame:
    return (
        edges.join(node_mapping.toDF("a", "new_a"), "a")
        .join(node_mapping.toDF("b", "new_b"), "b")
        .where(col("new_a") != col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
