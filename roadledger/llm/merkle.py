"""A Merkle manifest of a dataset, stored as a content-addressed graph, with inclusion proofs.

Every document is a leaf. Each language's leaves form a tree ordered by id, and the roots of those
trees (subroots) form a top-level tree with a single root. A node's digest is the SHA-256 of its
children's concatenated hex digests. A manifest folder contains:

    nodes/           Parquet: one record of `children` for each `digest`, partitioned by level
    leaves/          Parquet: each document's `leaf`, its `tree` and its `rank` in that tree
    manifest.json    the root and the shape of the trees; written last

Proofs are computed on demand. A lookup starts at the root and selects a child at each node using
one base-`fan_out` digit of its tree index, and then of its rank. The siblings along that path, in
reverse order, form the proof. Lookups with a common address prefix share the traversal, so the root
is read once rather than once per document.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    reverse,
    sha2,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from roadledger.llm.prefix_sums import with_prefix_sums
from roadledger.operators.frames import create_empty_df, union_all
from roadledger.operators.skew import salted_join
from roadledger.runtime.filesystem import Folder
from roadledger.runtime.scratch import materialize, scratch_scope

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_HEADER_FILENAME = "manifest.json"
_LEAVES_SCHEMA = "doc_id long, leaf string, tree long, rank long"
_NODES_SCHEMA = "digest string, children array<string>, level int"
_DIFF_SCHEMA = "doc_id long, change string, rows_lost long, rows_gained long"

# The left and right sibling digests at each node on the path, ordered from leaf to root.
_PROOF_SCHEMA = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class Manifest:
    """A stored manifest.

    Attributes:
        root: The root digest, or None if there are no documents.
        subroot_level: The height of the tallest language tree, at least 1. A shorter tree
            has no nodes on the levels between its subroot and this one.
    """

    root: str | None
    fan_out: int
    subroot_level: int
    root_level: int
    leaves: DataFrame
    nodes: DataFrame


def compute_leaf_hash() -> Column:
    """Return the SHA-256 of `LEAF_FIELDS`, encoded as `<byte length>:<value>`, or `-` if null."""
    values = (col(name).cast("string") for name in LEAF_FIELDS)
    encoded = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in encoded)), 256)


def write_manifest(docs: DataFrame, folder: str, fan_out: int = 8) -> Manifest:
    """Hash each document in full and write the manifest to a folder that doesn't already have one.

    Only digests are shuffled, and ranking is range-partitioned to tolerate skew across languages.
    A null `lang` or `doc_id` sorts first, and a null text hashes differently from an empty one.
    Rows that share an id are ordered by leaf hash, and each duplicate row gets its own leaf. Other
    columns are ignored. Empty input produces a manifest with no root.
    """
    target = Folder(docs.sparkSession, folder)
    if fan_out < 2:
        raise ValueError("a node needs room for two children")
    if target.exists(_HEADER_FILENAME):
        raise FileExistsError(f"{folder} holds a manifest")
    with scratch_scope():
        leaves, trees = _rank_leaves(docs)
        n_trees, max_width = trees.agg(count("*"), zeroifnull(F.max("width"))).first()
        leaf_nodes = leaves.select("tree", "rank", "width", col("leaf").alias("digest"))
        subtree_levels = list(
            _build_parent_levels(leaf_nodes, max(max_width, 2), fan_out)
        )
        subroots = subtree_levels[-1].select(lit(0), "tree", lit(n_trees), "digest")
        levels = [
            *subtree_levels,
            *_build_parent_levels(subroots.toDF(*leaf_nodes.columns), n_trees, fan_out),
        ]

        records = union_all(
            nodes.select("digest", "children", lit(level).alias("level"))
            for level, nodes in enumerate(levels, start=1)
        )
        records.dropna().distinct().write.partitionBy("level").parquet(
            f"{target.path}/nodes"
        )
        leaves.drop("width").write.parquet(f"{target.path}/leaves")
        root = levels[-1].agg(F.max("digest")).first()[0]
    shape = {
        "fan_out": fan_out,
        "subroot_level": len(subtree_levels),
        "root_level": len(levels),
    }
    target.publish_text(_HEADER_FILENAME, json.dumps({"root": root} | shape))
    return read_manifest(docs.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Load a manifest written by this or another application."""
    source = Folder(spark, folder)
    return Manifest(
        **json.loads(source.read_text(_HEADER_FILENAME)),
        leaves=spark.read.schema(_LEAVES_SCHEMA).parquet(f"{source.path}/leaves"),
        nodes=spark.read.schema(_NODES_SCHEMA).parquet(f"{source.path}/nodes"),
    )


def verify_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row against the manifest and return an independently checkable inclusion proof.

    Returns `doc_id`; its `leaf`, `subroot`, `root` and `proof` from the manifest; `folded_root`,
    recomputed from the proof and the current row; and `verified`, whether the two roots are equal.

    Each row is compared to the first leaf with the same hash, falling back to the first with the
    same id. If neither exists, as for a modified row with a null id, it has no proof and fails.
    Duplicate rows get the same result, other columns are ignored, and empty input returns no rows.
    """
    row_id = monotonically_increasing_id().alias("row")
    hashed = materialize(
        docs.select("doc_id", compute_leaf_hash().alias("leaf"), row_id)
    )
    first_address = F.min(struct("tree", "rank"))
    joined = hashed
    for key in ("leaf", "doc_id"):
        addresses = manifest.leaves.groupBy(key).agg(first_address.alias(f"by_{key}"))
        joined = salted_join(joined, addresses, key, "left", like=hashed)
    address = coalesce("by_leaf", "by_doc_id").alias("address")
    lookups = materialize(
        joined.select("doc_id", col("leaf").alias("presented"), address)
    )

    root = lit(manifest.root).cast("string")
    return (
        _traverse_to_leaves(manifest, lookups)
        .withColumns({"leaf": col("digest"), "root": root, "proof": reverse("path")})
        .withColumn(
            "folded_root", compute_root_from_proof(col("presented"), col("proof"))
        )
        .withColumn("verified", coalesce(col("folded_root") == root, lit(False)))
        .select("doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified")
    )


def compare_documents(docs: DataFrame, manifest: Manifest) -> DataFrame:
    """Diff documents against the manifest by id. Proofs can't detect missing or duplicated rows.

    Returns `doc_id`, `change` (`added`, `removed` or `changed`), `rows_lost` and `rows_gained` for
    ids that differ. A modified row counts as one lost and one gained. Null is treated as a regular
    id, each duplicate row counts, and other columns are ignored. Empty input marks all ids removed.
    """
    current_leaves = docs.select(
        col("doc_id").cast("long"), compute_leaf_hash().alias("leaf")
    )
    return _diff_leaves(manifest.leaves, current_leaves)


def compare_manifests(old: Manifest, new: Manifest) -> DataFrame:
    """Diff two manifests like `compare_documents`, without texts. Reads nothing if roots match."""
    if old.root == new.root:
        return create_empty_df(old.leaves.sparkSession, _DIFF_SCHEMA)
    return _diff_leaves(old.leaves, new.leaves)


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root digest from a leaf hash and its inclusion proof."""

    def hash_parent(digest: Column, step: Column) -> Column:
        return sha2(concat(step["before"], digest, step["after"]), 256)

    return aggregate(proof, leaf, hash_parent)


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's digests, concatenated leaf to root and left to right."""
    siblings = transform(proof, lambda step: concat(step["before"], step["after"]))
    return sha2(array_join(siblings, ""), 256)


def _diff_leaves(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff leaves by id, aggregating counts instead of joining to tolerate skewed ids."""
    combined = union_all(
        leaves.select("doc_id", "leaf", lit(is_new).alias("is_new"))
        for leaves, is_new in ((old, False), (new, True))
    )
    before, after = col("before"), col("after")
    counts = combined.groupBy("doc_id", "leaf").agg(
        count_if(~col("is_new")).alias("before"), count_if("is_new").alias("after")
    )
    change = when(F.sum(before) == 0, "added").when(F.sum(after) == 0, "removed")
    by_id = counts.groupBy("doc_id").agg(
        change.otherwise("changed").alias("change"),
        F.sum(greatest(before - after, lit(0))).alias("rows_lost"),
        F.sum(greatest(after - before, lit(0))).alias("rows_gained"),
    )
    return by_id.where(col("rows_lost") + col("rows_gained") > 0)


def _rank_leaves(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the leaves with their `tree`, `rank` and tree `width`, and a summary row per tree."""
    # The row id is a tiebreaker that lets range partitioning split otherwise identical rows.
    row_id = monotonically_increasing_id().alias("row")
    doc_id = col("doc_id").cast("long")
    hashed = materialize(
        docs.select("lang", doc_id, compute_leaf_hash().alias("leaf"), row_id)
    )
    ranked = materialize(with_prefix_sums(hashed, hashed.columns, place=lit(1)))
    languages = ranked.groupBy(col("lang").alias("language")).agg(
        F.min("place").alias("start"), count("*").alias("width")
    )
    trees = materialize(with_prefix_sums(languages, ["start"], tree=lit(1)))
    leaves = ranked.join(trees, col("lang").eqNullSafe(col("language"))).select(
        "doc_id", "leaf", "tree", (col("place") - col("start")).alias("rank"), "width"
    )
    return materialize(leaves), trees


def _build_parent_levels(
    nodes: DataFrame, max_width: int, fan_out: int
) -> Iterator[DataFrame]:
    """Yield parent levels until all trees have one node. A tree's only node is promoted as is."""
    sorted_digests = sort_array(collect_list(struct("rank", "digest")))["digest"].alias(
        "run"
    )
    children = when(col("width") > 1, col("run"))
    digest = coalesce(sha2(array_join(children, ""), 256), col("run")[0])
    while max_width > 1:
        by_parent = nodes.groupBy(
            "tree", "width", expr(f"rank DIV {fan_out}").alias("parent")
        )
        nodes = materialize(
            by_parent.agg(sorted_digests).select(
                "tree",
                col("parent").alias("rank"),
                expr(f"(width + {fan_out - 1}) DIV {fan_out}").alias("width"),
                digest.alias("digest"),
                children.alias("children"),
            )
        )
        max_width = -(-max_width // fan_out)
        yield nodes


def _traverse_to_leaves(manifest: Manifest, lookups: DataFrame) -> DataFrame:
    """Traverse from the root to each leaf `address`, adding its `digest`, `subroot` and `path`."""
    addresses = [lookups]
    for level in range(1, manifest.root_level):
        addresses.append(
            addresses[-1]
            .select(_parent_address(manifest, level).alias("address"))
            .distinct()
        )

    # Use a data row rather than a literal, so the root is looked up by equi-join like other nodes.
    root = pa.table(
        {"tree": [0], "rank": [0], "digest": pa.array([manifest.root], pa.string())}
    )
    frontier = lookups.sparkSession.createDataFrame(root).select(
        struct("tree", "rank").alias("address"),
        "digest",
        col("digest").alias("subroot"),
        array().cast(_PROOF_SCHEMA).alias("path"),
    )
    for level in range(manifest.root_level, 0, -1):
        records = manifest.nodes.where(col("level") == level).select(
            "digest", "children"
        )
        current = frontier.select(
            col("address").alias("node"), "digest", "subroot", "path"
        )
        parents = current.join(records, "digest", "left")
        children = addresses[level - 1].join(
            parents, _parent_address(manifest, level) == col("node"), "left"
        )
        frontier = children.withColumns(_descend_one_level(manifest, level)).drop(
            "node", "children"
        )
    return frontier


def _descend_one_level(manifest: Manifest, level: int) -> dict[str, Column]:
    """Select the child indexed by the last digit of `address` and append its siblings to `path`."""
    child_index = (
        col("address")[_address_field_for_level(manifest, level)] % manifest.fan_out
    ).cast("int")
    siblings = struct(
        array_join(F.slice("children", 1, child_index), "").alias("before"),
        array_join(F.slice("children", child_index + 2, manifest.fan_out), "").alias(
            "after"
        ),
    )
    digest = coalesce(get("children", child_index), "digest")
    path = when(isnull("children"), col("path")).otherwise(
        array_append("path", siblings)
    )
    subroot = digest if level > manifest.subroot_level else col("subroot")
    return {"digest": digest, "subroot": subroot, "path": path}


def _parent_address(manifest: Manifest, level: int) -> Column:
    """Return the address of the node at `level` that is the parent of `address`."""
    field_name = _address_field_for_level(manifest, level)
    parent_index = expr(f"address.{field_name} DIV {manifest.fan_out}")
    return col("address").withField(field_name, parent_index)


def _address_field_for_level(manifest: Manifest, level: int) -> str:
    """Return the address field that indexes the children of a node at this level."""
    return "tree" if level > manifest.subroot_level else "rank"
