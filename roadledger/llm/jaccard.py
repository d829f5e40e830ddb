"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

If two sets have similarity at least t, their prefixes (the first (1 - t) of each set) overlap under
any global shingle ordering. A pair is verified only if it passes under every ordering used (Rong et
al., "Efficient and scalable processing of string similarity join", TKDE 2013). The steps are:

1. Deduplicate identical shingle sets, identifying each by a 64-bit digest.
2. Prune sets in which more than (1 - t) of the shingles are unique, as they can't match. Counting a
   fixed fraction of the hash range rules out most of a corpus. The rest are the *candidates*.
3. Compute each candidate's prefixes. Every ordering starts with the shingles unique to one set. The
   first ordering continues by ascending frequency, and the others by different hashes.
4. Join sets on the tokens of the first prefix, in blocks of bounded size. A set is shuffled once
   to each block in which it has a candidate match, and the task intersects the filters and
   verifies. Candidate pairs are never materialized as rows.

A group of m near-duplicates has O(m^2) edges, but m are enough to connect it. To find components,
each set is therefore first verified against a single central candidate, its anchor. The components
formed by those edges are called stars, and step 4 covers exactly the pairs in different stars.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    bool_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    mode,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from roadledger.llm.chunks import Columns, map_text_partitions, with_text_columns
from roadledger.llm.corpus import unique_column_name
from roadledger.llm.shingles import find_block_matches, shingle_sets
from roadledger.llm.words import hash_all
from roadledger.operators.components import connected_components
from roadledger.runtime.scratch import (
    materialize,
    materialize_with_count,
    materialize_result,
)

# Maximum number of ids to broadcast when filtering documents. Above this, use a shuffle join.
MAX_BROADCAST_IDS = 1_000_000

# Step 2 counts the shingles in this multiple of (1 - t) of the hash range.
_SCREENING_MARGIN = 1.6

# Fixed overhead per set, in shingles, added when sizing blocks.
_SET_OVERHEAD = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents. `orders` and `block_shingles` don't affect the result."""

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3
    block_shingles: int = 250_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.orders) < 1:
            raise ValueError(f"out of range: {self}")

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10_000)

    @property
    def prefixes(self) -> list[str]:
        return [f"prefix_{order}" for order in range(self.orders)]

    def spare(self, n: Column) -> Column:
        """Return how many of a set's `n` shingles may be missing from a matching set."""
        return _multiply_and_truncate(n, 1 - self.ratio)

    def largest_partner(self, n: Column, overlap: Column) -> Column:
        """Return the largest set size that matches size `n`, given `overlap` shared shingles."""
        return _multiply_and_truncate(overlap, 1 + 1 / self.ratio) - n


def find_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the lowest id in its component.

    Null texts and texts with no words match nothing. Each row is a separate document, even if its
    id is duplicated. Null ids are included, but `component_id` is null only if the component has no
    other id. Texts are compared in full and other columns are ignored. Empty input returns no rows.
    """
    metadata = _compute_set_metadata(docs, config)
    labeled = _with_components(docs, metadata, config)
    min_ids = materialize(
        labeled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    )
    components = labeled.join(min_ids, "component").select(
        "doc_id", "n", "component_id"
    )
    empty_docs = metadata.where("n = 0").select("doc_id", "n", "doc_id")
    return components.union(empty_docs).withColumnRenamed("n", "n_shingles")


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Run the full similarity self-join and return (documents, edges).

    Documents has each row's `doc_id`, `n_shingles`, `set_id` and `n_links`, the number of other
    documents it matches. Edges has one row (`a`, `b`) per pair of distinct matching sets. Texts
    with no words have a null `set_id`.
    """
    metadata = _compute_set_metadata(docs, config)
    edges = materialize_result(
        docs.sparkSession, lambda: _find_edges(docs, metadata, config, False)
    )
    doc_counts = materialize(
        metadata.where(isnotnull("set_id")).groupBy("set_id").count()
    )
    symmetric_edges = edges.toDF("own", "set_id").union(edges.select("b", "a"))
    neighbors = (
        symmetric_edges.join(doc_counts, "set_id")
        .select("own", "count")
        .union(doc_counts)
    )
    degrees = materialize(
        neighbors.groupBy("own").agg((F.sum("count") - 1).alias("n_links"))
    )
    joined = metadata.join(degrees, col("set_id") == col("own"), "left").fillna(
        0, "n_links"
    )
    return (
        joined.select("doc_id", col("n").alias("n_shingles"), "set_id", "n_links"),
        edges,
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the lowest id in each connected component, unchanged.

    Null texts and texts with no words are always kept. Each row is a separate document, so
    duplicate rows collapse to one and dissimilar texts sharing an id are kept. Null ids sort last.
    """
    metadata = _compute_set_metadata(docs, config)
    first_doc = F.min(struct(isnull("doc_id"), "doc_id", "set_id")).alias("first")
    canonical = (
        _with_components(docs, metadata, config).groupBy("component").agg(first_doc)
    )
    canonical = materialize(canonical.select("first.doc_id", "first.set_id"))
    ids_to_keep = canonical.select("doc_id").union(
        metadata.where("n = 0").select("doc_id")
    )
    duplicate_ids = materialize(
        metadata.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return _filter_by_ids(docs, ids_to_keep)

    # Use `set_id` to disambiguate rows that share a `doc_id`.
    rows = _filter_by_ids(docs, duplicate_ids).select(
        "doc_id", "text", struct("*").alias("row")
    )
    rows = materialize(_with_set_metadata(rows, config).drop("text"))
    matched = rows.join(canonical.toDF("chosen_id", "set_id"), "set_id").where(
        "doc_id <=> chosen_id"
    )
    deduplicated = matched.groupBy("set_id").agg(min_by("row", "row.text").alias("row"))
    resolved = (
        deduplicated.select("row")
        .union(rows.where("n = 0").select("row"))
        .select("row.*")
    )
    return _filter_by_ids(docs, ids_to_keep.subtract(duplicate_ids)).union(resolved)


def _with_components(
    docs: DataFrame, metadata: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the metadata rows with non-empty shingle sets, adding a `component` column."""
    edges = materialize_result(
        docs.sparkSession, lambda: _find_edges(docs, metadata, config, True)
    )
    components = connected_components(edges).toDF("set_id", "component")
    labeled = metadata.where("n > 0").join(components, "set_id", "left")
    return labeled.withColumn("component", coalesce("component", "set_id"))


def _compute_set_metadata(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, `set_id` and set size `n` (step 1)."""
    return materialize(
        _with_set_metadata(docs.select("doc_id", "text"), config).drop("text")
    )


def _with_set_metadata(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_metadata(texts: pa.Array) -> Columns:
        sets = shingle_sets(texts, config.shingle_words)
        return {
            "set_id": pa.array(_hash_sets(sets), mask=_set_sizes(sets) == 0),
            "n": _set_sizes(sets),
        }

    return with_text_columns(docs, compute_metadata, "set_id long, n long")


def _find_edges(
    docs: DataFrame, metadata: DataFrame, config: SimilarityConfig, spanning: bool
) -> DataFrame:
    """Return all edges (`a`, `b`) between sets, or if `spanning`, enough to preserve components."""
    candidates = _filter_by_ids(
        docs.select("doc_id", "text"), _find_candidate_ids(docs, metadata, config)
    )
    sets = materialize_result(
        docs.sparkSession, lambda: _with_prefixes(candidates, config)
    )
    postings = materialize(_build_postings(sets, config))
    anchors = postings.groupBy("set_id", "n").agg(mode("pivot", True).alias("anchor"))
    if spanning:
        anchored = materialize(_verify_anchors(anchors, sets, config))
    else:
        anchored = materialize(anchors.withColumn("linked", lit(False)))
    anchor_edges = anchored.where("linked AND set_id <> anchor").selectExpr(
        "set_id AS a", "anchor AS b"
    )
    stars = connected_components(anchor_edges).toDF("set_id", "star")
    assignments = _assign_blocks(anchored, config).join(stars, "set_id", "left")
    block_postings = postings.join(
        assignments.withColumn("star", coalesce("star", "set_id")), "set_id"
    )
    block_pair_sets = _assign_block_pairs(materialize(block_postings)).join(
        sets, "set_id"
    )
    return _verify_blocks(block_pair_sets, config, spanning).union(anchor_edges)


def _find_candidate_ids(
    docs: DataFrame, metadata: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one `doc_id` for each set that may have a match (step 2)."""
    hash_fraction = min(1, _SCREENING_MARGIN * (1 - config.threshold))
    unique_counts = (
        _explode_shingles(docs, config, below=int(hash_fraction * 2**64))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("highest"))
        .where(col("set_id") == col("highest"))
        .groupBy("set_id")
        .agg(F.count("*").alias("alone"))
    )
    sets = (
        metadata.where("n > 0")
        .groupBy("set_id", "n")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    is_candidate = zeroifnull("alone") <= config.spare(col("n"))
    return sets.join(unique_counts, "set_id", "left").where(is_candidate)


def _with_prefixes(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return `set_id`, `n`, `shared` shingles, their part of each prefix, and `centrality` (step 3)."""
    shingles = materialize(_explode_shingles(candidates, config))
    frequencies = materialize(shingles.groupBy("shingle").count().where("count > 1"))
    grouped = shingles.join(frequencies, "shingle").groupBy("set_id", "n")
    sets = grouped.agg(
        sort_array(collect_set(struct("count", "shingle")))["shingle"].alias("shared"),
        (F.sum("count") / col("n")).alias("centrality"),
    )
    length = config.spare(col("n")) + 1 - (col("n") - size("shared"))

    def build_prefix(order: int) -> Column:
        # Hashing a long is one-to-one, so the hash serves as both shingle id and sort key.
        rehashed = transform("shared", lambda shingle: xxhash64(lit(order), shingle))
        return F.slice(
            sort_array(rehashed) if order else col("shared"), 1, length.cast("int")
        )

    prefixes = {name: build_prefix(order) for order, name in enumerate(config.prefixes)}
    return sets.where(length > 0).withColumns(prefixes)


def _build_postings(sets: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build an inverted index of the tokens in each set's first prefix.

    A token's `pivot` is the most central set containing it. A pair only needs to join on its first
    common token. There is no overlap before that token, which gives the posting's `reach`: the
    maximum size of a matching set.
    """
    tokens = sets.select(
        "set_id",
        "n",
        "centrality",
        size("shared").alias("n_shared"),
        posexplode(config.prefixes[0]).alias("place", "token"),
    )
    max_overlap = col("n_shared") - col("place")
    tokens = tokens.withColumn("reach", config.largest_partner(col("n"), max_overlap))
    pivot = max_by("set_id", col("centrality") + col("set_id") / 2.0**80).alias("pivot")
    token_stats = (
        tokens.groupBy("token").agg(pivot, *_size_bounds()).where("members > 1")
    )
    postings = tokens.join(materialize(token_stats), "token").where(_within_bounds())
    return postings.select("token", "set_id", "n", "reach", "pivot")


def _verify_anchors(
    anchors: DataFrame, sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Add `linked`: whether a set and its anchor pass all prefix filters and meet the threshold."""
    anchor_sets = sets.select(
        col("set_id").alias("anchor"), struct("*").alias("theirs")
    )
    is_match = lit(True)
    for name in config.prefixes:
        is_match &= arrays_overlap(name, f"theirs.{name}")
    overlap = size(array_intersect("shared", "theirs.shared"))
    is_match &= col("theirs.n") <= config.largest_partner(col("n"), overlap)
    is_own_anchor = col("anchor") == col("set_id")
    pairs = (
        anchors.where(~is_own_anchor)
        .join(sets.drop("n"), "set_id")
        .join(anchor_sets, "anchor")
    )
    self_anchored = anchors.where(is_own_anchor).withColumn("linked", lit(True))
    return self_anchored.union(pairs.select(*anchors.columns, is_match))


def _assign_blocks(anchored: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Partition each anchor's sets into blocks, separating those that match it from the rest."""
    anchored = anchored.withColumn("family", xxhash64("anchor", "linked"))
    n_blocks = ceil(F.sum(col("n") + _SET_OVERHEAD) / config.block_shingles).alias(
        "parts"
    )
    block = xxhash64("family", pmod("set_id", "parts")).alias("block")
    block_counts = materialize(anchored.groupBy("family").agg(n_blocks))
    return anchored.join(block_counts, "family").select("set_id", block)


def _assign_block_pairs(postings: DataFrame) -> DataFrame:
    """Assign each set to the block pairs (`low`, `high`) where it may have a new edge (step 4).

    Most sets containing a frequent token belong to one star, the token's `main` star. Their
    postings are joined only with blocks outside that star, to avoid joining the star with itself.
    """
    single_star = when(F.min("star") == F.max("star"), F.min("star")).alias(
        "their_star"
    )
    blocks = materialize(
        postings.groupBy("token", col("block").alias("host")).agg(
            single_star, *_size_bounds()
        )
    )
    has_multiple_stars = F.min("their_star") != F.max("their_star")
    main_stars = blocks.groupBy("token").agg(
        max_by("their_star", when(isnotnull("their_star"), col("members"))).alias(
            "main"
        ),
        (has_multiple_stars | bool_or(isnull("their_star"))).alias("unsettled"),
    )
    main_stars = materialize(main_stars.where("unsettled").drop("unsettled"))
    postings, blocks = (
        materialize(df.join(main_stars, "token")) for df in (postings, blocks)
    )
    in_main, block_in_main = (
        col(name).eqNullSafe(col("main")) for name in ("star", "their_star")
    )
    joined = postings.where(~in_main).join(blocks, "token")
    joined = joined.union(
        postings.where(in_main).join(blocks.where(~block_in_main), "token")
    )
    candidates = joined.where(
        _within_bounds() & ~col("star").eqNullSafe(col("their_star"))
    )
    low = least("block", "host").alias("low")
    high = greatest("block", "host").alias("high")
    return candidates.select("set_id", "star", "block", low, high).distinct()


def _verify_blocks(
    block_pair_sets: DataFrame, config: SimilarityConfig, spanning: bool
) -> DataFrame:
    def verify(sets: pa.Table) -> pa.Table:
        matches = find_block_matches(sets, config.prefixes, config.ratio, spanning)
        pairs = [
            np.stack(np.broadcast_arrays(set_id, match_ids))
            for set_id, match_ids in matches
        ]
        edges = np.sort(np.hstack([np.empty((2, 0), np.int64), *pairs]), axis=0)
        return pa.table({"a": edges[0], "b": edges[1]})

    return block_pair_sets.groupBy("low", "high").applyInArrow(verify, "a long, b long")


def _explode_shingles(
    docs: DataFrame, config: SimilarityConfig, below: int = 2**64
) -> DataFrame:
    """Return (`shingle`, `set_id`, `n`) for hashes under `below`, deduplicating sets per chunk."""

    def explode_chunks(chunks: Iterator[pa.Array]) -> Iterator[Columns]:
        for texts in chunks:
            sets = shingle_sets(texts, config.shingle_words)
            digests, first_indices = np.unique(_hash_sets(sets), return_index=True)
            filtered_sets = [sets[i][sets[i] < below] for i in first_indices]
            yield {
                "shingle": np.concatenate(filtered_sets).view(np.int64),
                "set_id": np.repeat(digests, _set_sizes(filtered_sets)),
                "n": np.repeat(
                    _set_sizes(sets)[first_indices], _set_sizes(filtered_sets)
                ),
            }

    return map_text_partitions(
        docs, explode_chunks, "shingle long, set_id long, n long"
    )


def _filter_by_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    join_key = unique_column_name(docs, "_wanted")
    ids, count = materialize_with_count(doc_ids.select(col("doc_id").alias(join_key)))
    ids = broadcast(ids) if count <= MAX_BROADCAST_IDS else ids
    return docs.join(ids, col("doc_id").eqNullSafe(col(join_key)), "left_semi")


def _size_bounds() -> list[Column]:
    return [
        F.min("n").alias("min_n"),
        F.max("reach").alias("max_reach"),
        F.count("*").alias("members"),
    ]


def _within_bounds() -> Column:
    return (col("reach") >= col("min_n")) & (col("n") <= col("max_reach"))


def _multiply_and_truncate(count: Column, factor: Fraction) -> Column:
    return call_function(
        "div", count.cast("long") * factor.numerator, lit(factor.denominator)
    )


def _hash_sets(sets: list[np.ndarray]) -> np.ndarray:
    return hash_all(sets).view(np.int64)


def _set_sizes(sets: list[np.ndarray]) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64)
