"""Multi-source shortest paths in a graph whose members are linked by shared keys.

A key with two members becomes an edge between them. A key with more becomes a hub node, half a hop
from each member, which avoids generating all member pairs. The search expands iteratively from the
sources, and each round writes only the distances that it improved.

A long chain would cost a round per hop, so chains are contracted first. Pointer jumping finds each
chain node's endpoints and its distances to them, in a number of rounds logarithmic in the chain's
length. The search then traverses the whole chain in one step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, struct

from roadledger.operators.frames import union_all
from roadledger.operators.skew import repeated_joins, salted_join
from roadledger.runtime.scratch import (
    Accumulation,
    materialize,
    materialize_with_metric,
    materialize_result,
    scratch_scope,
)

# Lengths are measured in half hops.
_HOP = 2

# Number of pointer jumps or search steps between materializations.
_STEPS_PER_ROUND = 2


def find_nearest_sources(
    memberships: DataFrame, sources: DataFrame, member_col: str, key: str
) -> DataFrame:
    """Find each member's nearest source and return (`member_col`, `hops`, `source`).

    Ties are broken by the lowest source. Unreachable members are omitted. `memberships` is scanned
    several times, so materialize it if it is expensive to compute.
    """
    links = memberships.select(member_col, key).toDF("member", "key")

    def make_node(member_col: str | None, key: str | None = None) -> Column:
        fields = (col(name) if name else lit(None) for name in (member_col, key))
        return struct(*fields).cast(links.schema.toNullable())

    def compute() -> DataFrame:
        source_nodes = materialize(
            sources.select(make_node(member_col), member_col)
            .toDF("node", "source")
            .distinct()
        )
        key_stats = links.groupBy("key").agg(
            F.min("member"), F.max("member"), count("*")
        )
        shared_keys = materialize(
            key_stats.toDF("key", "low", "high", "size").dropna().where("low <> high")
        )
        direct_edges = shared_keys.where("size = 2").select(
            make_node("low"), make_node("high"), lit(_HOP)
        )
        hub_links = salted_join(
            links, shared_keys.where("size > 2"), "key", "left_semi"
        )
        edges = direct_edges.union(
            hub_links.select(make_node("member"), make_node(None, "key"), lit(1))
        ).distinct()
        arcs = _build_shortcut_arcs(
            materialize(edges.toDF("node", "end", "length")), source_nodes
        )
        reached_members = _propagate_distances(arcs, source_nodes).where(
            isnotnull("node.member")
        )
        hops = (col("distance") / _HOP).cast("int").alias("hops")
        return reached_members.select(
            col("node.member").alias(member_col), hops, "source"
        )

    return materialize_result(memberships.sparkSession, compute)


def _build_shortcut_arcs(edges: DataFrame, source_nodes: DataFrame) -> DataFrame:
    """Build arcs (`node`, `end`, `length`) from non-chain nodes, with shortcuts along chains."""
    arcs = edges.union(edges.select("end", "node", "length"))
    chain_nodes = (
        arcs.groupBy("node")
        .count()
        .where("count = 2")
        .join(source_nodes, "node", "left_anti")
    )
    chain_flags = materialize(chain_nodes.select("node", lit(True).alias("open")))
    flagged_arcs = materialize(
        arcs.join(chain_flags.toDF("node", "in_chain"), "node", "left")
        .join(chain_flags.toDF("end", "open"), "end", "left")
        .fillna(False)
    )
    # A pointer is a path from `node` to `end`: `first` follows `node`, and `last` precedes `end`.
    pointers = flagged_arcs.where("in_chain").select(
        "node", "end", "node", "end", "length", "open"
    )
    pointers = pointers.toDF("node", "first", "last", "end", "length", "open")
    # Pointers in an isolated cycle stay open, but are unreachable from any source.
    prev_open_count = None
    open_count = pointers.where("open").count()
    while open_count not in (0, prev_open_count):
        for _ in range(_STEPS_PER_ROUND):
            pointers = _jump_pointers(pointers)
        prev_open_count = open_count
        pointers, open_count = materialize_with_metric(pointers, count_if("open"))

    resolved = pointers.where("NOT open")
    exits = resolved.where("first = end").selectExpr(
        "node", "first AS exit", "length AS step"
    )
    chain_spans = resolved.join(exits, "node").where("first <> exit")
    shortcuts = [
        flagged_arcs.where("NOT in_chain AND NOT open").select("node", "end", "length"),
        resolved.select("end", "node", "length"),
        chain_spans.select("end", "exit", col("length") + col("step")),
    ]
    return materialize(union_all(df.toDF("node", "end", "length") for df in shortcuts))


def _jump_pointers(pointers: DataFrame) -> DataFrame:
    """Extend each open pointer with the pointer that continues from its end node."""
    successors = pointers.select(col("node").alias("end"), struct("*").alias("next"))
    joined = pointers.where("open").join(successors, "end").where("next.first <> last")
    length = col("length") + col("next.length")
    extended = joined.select(
        "node", "first", "next.last", "next.end", length, "next.open"
    )
    return pointers.where("NOT open").union(extended)


def _propagate_distances(arcs: DataFrame, source_nodes: DataFrame) -> DataFrame:
    """Relax arcs until the distances converge. `fresh` marks distances not yet propagated."""
    frontier = source_nodes.withColumns({"distance": lit(0), "fresh": lit(True)})
    distances = Accumulation(frontier)
    next_distance = (col("distance") + col("length")).alias("distance")
    with repeated_joins(arcs, "node") as join_arcs:
        while not frontier.isEmpty():
            step_results = []
            for step in range(1, _STEPS_PER_ROUND + 1):
                is_pending = lit(step == _STEPS_PER_ROUND).alias("fresh")
                expanded = join_arcs(
                    _best(step_results[-1]) if step_results else frontier
                )
                step_results.append(
                    expanded.select(
                        col("end").alias("node"), next_distance, "source", is_pending
                    )
                )
            with scratch_scope():
                candidates = materialize(_best(union_all(step_results)))
                frontier = distances.add(
                    _filter_improved_distances(candidates, distances.rows)
                ).where("fresh")
    return _best(distances.rows)


def _best(candidates: DataFrame) -> DataFrame:
    min_candidate = F.min(struct("distance", "source", "fresh")).alias("best")
    return candidates.groupBy("node").agg(min_candidate).select("node", "best.*")


def _filter_improved_distances(
    candidates: DataFrame, distances: DataFrame
) -> DataFrame:
    """Keep the candidates whose (`distance`, `source`) is lower than any recorded for their node.

    Spark broadcasts the nodes of a small frontier, so `distances` is then scanned but not shuffled.
    """
    sort_key = struct("distance", "source")
    existing = (
        distances.join(candidates, "node", "left_semi")
        .select("node", sort_key)
        .toDF("holder", "held")
    )
    is_dominated = (col("holder") == col("node")) & (col("held") <= sort_key)
    return candidates.join(existing, is_dominated, "left_anti")
