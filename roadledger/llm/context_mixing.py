"""Score documents by their likelihood under a context-mixing compressor trained on a corpus.

An online learner (see `bit_model`) makes one pass over each partition of the training texts. A tree
aggregation then sums the learners' counts and averages their mixers. Counts are stored per context
in a distributed table of blocks that grows with the corpus. Tasks emit counts in bounded runs, and
the number of blocks scales with the number of entries, so neither long texts nor random bytes
increase the number of counts a task holds.

For scoring, distinct events are shuffled to their blocks, where their costs in bits are computed.
Costs of frequent events are broadcast to avoid hot join keys. All other costs are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    isnull,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
    zeroifnull,
)

from roadledger.llm import byte_events
from roadledger.llm.bit_model import BitModel, Counts, OnlineLearner, Mixer
from roadledger.llm.byte_events import (
    NUM_CONTEXT_BUCKETS,
    get_context_buckets,
    hash_events,
)
from roadledger.llm.chunks import Columns, iter_chunks_with_ids, map_text_partitions
from roadledger.llm.corpus import unique_column_name
from roadledger.operators.frames import union_all
from roadledger.runtime.scratch import (
    materialize,
    materialize_with_metric,
    materialize_result,
)

_CHUNK_BYTES = 8 << 20

# Maximum run entries per stored row, and approximate entries aggregated or scored per task.
_ROW_ENTRIES = 1 << 15
_BLOCK_ENTRIES = 1 << 20

_MIXER_BLOCK, _SHORT_BLOCK = -1, 0
_FAN_IN = 64
_RUNS = "block long, learner long, size long, numbers binary"
_BLOCKS = "block long, learner long, numbers binary"
_PRICES = "event long, magnitude int, bits double"

# Each row holds either a text's totals for one window or one of its infrequent events.
_LOOKED_UP = "row long, digest binary, n_bytes double, bits double, event long"


@dataclass(frozen=True)
class Model:
    """A trained context-mixing model.

    Attributes:
        short: Counts for contexts of up to two bytes, which every task needs.
        blocks: Counts for longer contexts, as packed `numbers` keyed by `block` (1 to `n_blocks`).
    """

    mixer: Mixer
    short: Counts
    blocks: DataFrame
    n_blocks: int


def train_model(docs: DataFrame) -> Model:
    """Train a model on all texts. Nulls are treated as empty, and duplicate rows each count.

    Counts are independent of partitioning, but the mixer varies slightly with it. Empty input
    produces a model that assigns 8 bits to every byte. Each task needs a few hundred megabytes of
    memory plus about four times the size of its longest text.
    """
    blocks = materialize_result(docs.sparkSession, partial(_count_blocks, docs))
    n_blocks = blocks.agg(F.max("n_blocks")).first()[0] or 1
    blocks = blocks.drop("n_blocks")

    short_counts = Counts.total([])
    mixer = Mixer.filled(0, 0)
    for block, packed in blocks.where(col("block") <= _SHORT_BLOCK).collect():
        if block == _MIXER_BLOCK:
            weighted_sums = np.frombuffer(packed)
            mixer = Mixer.from_vector(weighted_sums[1:] / weighted_sums[0])
        else:
            short_counts = Counts(*_unpack(packed, 2))
    return Model(
        mixer, short_counts, blocks.where(col("block") > _SHORT_BLOCK), n_blocks
    )


def score_documents(
    docs: DataFrame, model: Model, max_frequent: int = 1 << 21
) -> DataFrame:
    """Add the `score` and `bits_per_byte` columns computed by `score_texts` to each row."""
    scores_col = unique_column_name(docs, "_scores")
    scores = score_texts(docs, model, max_frequent).select(
        struct("*").alias(scores_col)
    )
    joined = docs.join(
        scores, text_digest(col("text")) == col(scores_col)["digest"], "left"
    )
    return joined.withColumns(
        {c: col(scores_col)[c] for c in ("score", "bits_per_byte")}
    ).drop(scores_col)


def score_texts(
    docs: DataFrame, model: Model, max_frequent: int = 1 << 21
) -> DataFrame:
    """Return `digest`, `score` (log10 probability) and `bits_per_byte` for each distinct text.

    Texts are normalized before scoring: A-Z is lowercased, each word is followed by one space, and
    an end marker is appended. A null or empty text is just the marker. The texts themselves are
    neither copied nor shuffled.

    Args:
        max_frequent: Maximum number of event costs to broadcast. Does not affect the result.
    """
    return materialize_result(
        docs.sparkSession, partial(_score_texts, docs, model, max_frequent)
    )


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest used as the join key for a text's scores."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def _count_blocks(docs: DataFrame) -> DataFrame:
    run_stats = struct(zeroifnull(F.sum("size")), zeroifnull(F.max("learner")))
    runs, (n_entries, max_learner) = materialize_with_metric(
        map_text_partitions(docs, _learn, _RUNS, _CHUNK_BYTES), run_stats
    )
    n_blocks = min(n_entries // _BLOCK_ENTRIES + 1, NUM_CONTEXT_BUCKETS - 1)
    repacked = _repack_by_block(
        runs.where(isnull("block")), 2, partial(_assign_count_blocks, n_blocks=n_blocks)
    )
    blocks = repacked.unionByName(runs.dropna().drop("size"))
    while True:
        grouped = blocks.withColumn("learner", floor(col("learner") / _FAN_IN))
        blocks = grouped.groupBy("block", "learner").applyInArrow(
            _merge_block_counts, _BLOCKS
        )
        if not (max_learner := max_learner // _FAN_IN):
            return blocks.select("block", "numbers", lit(n_blocks).alias("n_blocks"))


def _score_texts(docs: DataFrame, model: Model, max_frequent: int) -> DataFrame:
    event_costs = materialize(_compute_event_costs(docs, model))
    histogram = dict(event_costs.groupBy("magnitude").count().collect())
    over_limit = (
        cutoff
        for cutoff in histogram
        if sum(histogram[m] for m in histogram if m >= cutoff) > max_frequent
    )
    is_frequent = col("magnitude") > max(over_limit, default=-1)
    frequent_costs = event_costs.where(is_frequent).select("event", "bits").toArrow()
    events, costs = (column.to_numpy() for column in frequent_costs.columns)
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(events), np.append(costs, 0))
    )

    texts = docs.select(text_digest(col("text")), "text")
    lookups = materialize(
        texts.mapInArrow(
            lambda batches: _look_up_event_costs(batches, *broadcast_costs.value),
            _LOOKED_UP,
        )
    )
    rare_costs = lookups.select("row", "event").join(
        event_costs.where(~is_frequent), "event"
    )
    window_totals = lookups.where(isnull("event")).drop("event")
    grouped = union_all(
        [window_totals.drop("digest"), rare_costs.select("row", "bits")]
    ).groupBy("row")
    totals = grouped.agg(F.sum("n_bytes").alias("n_bytes"), F.sum("bits").alias("bits"))
    first_rows = window_totals.groupBy("digest").agg(F.min("row").alias("row"))
    return first_rows.join(totals, "row").select(
        "digest",
        (-col("bits") * float(np.log10(2))).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )


def _compute_event_costs(docs: DataFrame, model: Model) -> DataFrame:
    """Return each distinct `event`, the floored log2 of its count, and its cost in `bits`.

    If the scoring data is larger than the training data, each block's events are split across
    several tasks.
    """
    event_counts = map_text_partitions(docs, _build_event_runs, _RUNS, _CHUNK_BYTES)
    runs, n_entries = materialize_with_metric(event_counts, zeroifnull(F.sum("size")))
    parts = n_entries // (model.n_blocks * _BLOCK_ENTRIES) + 1
    event_blocks = _repack_by_block(
        runs, 3, partial(_assign_event_partitions, n_blocks=model.n_blocks, parts=parts)
    )
    first_part = col("block") * parts
    model_blocks = model.blocks.withColumn(
        "block", explode(sequence(first_part, first_part + (parts - 1)))
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.short, model.mixer)
    )

    def compute_block_costs(event_rows: pa.Table, block: pa.Table) -> pa.Table:
        short_counts, mixer = broadcast_model.value
        entries = np.hstack([np.empty((3, 0), np.uint64), *_unpack_all(event_rows, 3)])
        events, counts = byte_events.distinct_events(
            entries[:2], entries[2].astype(np.float64)
        )
        bits = BitModel(Counts.total([short_counts, _load_counts(block)]), mixer).costs(
            events
        )
        magnitudes = np.log2(counts).astype(np.int32)
        return pa.table(
            {"event": hash_events(events), "magnitude": magnitudes, "bits": bits}
        )

    return (
        event_blocks.groupBy("block")
        .cogroup(model_blocks.groupBy("block"))
        .applyInArrow(compute_block_costs, _PRICES)
    )


def _learn(chunks: Iterator[pa.Array]) -> Iterator[Columns]:
    learner = OnlineLearner()
    short_counts = Counts.total([])
    for run in learner.read(chunks):
        n_short = run.families.searchsorted(np.uint64(1))
        short_counts = Counts.total([short_counts, run[:n_short]])
        yield from _serialize_run(run.keys[n_short:], run.occurrences[n_short:])
    if learner.bytes_seen:
        weighted_mixer = learner.bytes_seen * np.append(1, learner.mixer.vector())
        yield _row(_MIXER_BLOCK, 0, weighted_mixer.tobytes())
        yield _row(_SHORT_BLOCK, 0, _pack(short_counts.keys, short_counts.occurrences))


def _build_event_runs(chunks: Iterator[pa.Array]) -> Iterator[Columns]:
    for events, counts in byte_events.count_events(chunks):
        order = np.argsort(get_context_buckets(events).astype(np.uint16), kind="stable")
        yield from _serialize_run(
            *events.take(order, axis=1), counts[order].astype(np.uint64)
        )


def _serialize_run(*columns: np.ndarray) -> Iterator[Columns]:
    """Serialize a run into rows of bounded size, with no block assigned yet."""
    for start in range(0, len(columns[0]), _ROW_ENTRIES):
        slices = [column[start : start + _ROW_ENTRIES] for column in columns]
        yield _row(None, len(slices[0]), _pack(*slices))


def _row(block: int | None, size: int, numbers: bytes) -> Columns:
    partition_id = TaskContext.get().partitionId()
    return {
        "block": [block],
        "learner": [partition_id],
        "size": [size],
        "numbers": [numbers],
    }


def _repack_by_block(
    runs: DataFrame, n_columns: int, place: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Repack each run's entries by the `block` that `place` assigns them to."""

    def repack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = [
                {"block": block, "learner": learner, "numbers": packed}
                for learner, entries in zip(
                    batch[0].to_pylist(), _unpack_all(batch, n_columns)
                )
                for block, packed in _pack_by_group(place(entries), *entries).items()
            ]
            yield pa.RecordBatch.from_pylist(rows)

    return runs.select("learner", "numbers").mapInArrow(repack_batches, _BLOCKS)


def _look_up_event_costs(
    batches: Iterator[pa.RecordBatch], frequent_events: pd.Index, costs: np.ndarray
) -> Iterator[pa.RecordBatch]:
    row_id = TaskContext.get().partitionId() << 33
    for digests, texts in iter_chunks_with_ids(batches, _CHUNK_BYTES):
        for window in byte_events.iter_windows(texts):
            events = hash_events(window.events())
            cost_indices = frequent_events.get_indexer(events)
            n_bytes, bits = window.sums(np.ones(len(events)), costs[cost_indices])
            nonempty = np.flatnonzero(n_bytes)
            totals = {
                "digest": digests.take(nonempty),
                "n_bytes": n_bytes[nonempty],
                "bits": bits[nonempty],
            }
            text_indices, rare_indices = window.occurrences(cost_indices < 0)
            outputs = [
                {"row": row_id + nonempty} | totals,
                {"row": row_id + text_indices, "event": events[rare_indices]},
            ]
            yield from pa.concat_tables(
                map(pa.table, outputs), promote_options="default"
            ).to_batches()
            row_id = row_id + len(bits) - 1
            digests = digests[len(bits) - 1 :]


def _merge_block_counts(group: pa.Table) -> pa.Table:
    if group["block"][0].as_py() == _MIXER_BLOCK:
        merged = sum(
            np.frombuffer(packed.as_py()) for packed in group["numbers"]
        ).tobytes()
    else:
        counts = _load_counts(group)
        merged = _pack(counts.keys, counts.occurrences)
    numbers = pa.array([merged], group["numbers"].type)
    return group.select(["block", "learner"])[:1].append_column("numbers", numbers)


def _assign_count_blocks(entries: np.ndarray, n_blocks: int) -> np.ndarray:
    return _buckets_to_blocks(Counts(*entries).families, n_blocks)


def _assign_event_partitions(
    entries: np.ndarray, n_blocks: int, parts: int
) -> np.ndarray:
    return (
        _buckets_to_blocks(get_context_buckets(entries), n_blocks) * parts
        + hash_events(entries) % parts
    )


def _buckets_to_blocks(buckets: np.ndarray, n_blocks: int) -> np.ndarray:
    """Map bucket 0 to its own block and range-partition the remaining buckets evenly."""
    return (buckets.view(np.int64) - 1) * n_blocks // (NUM_CONTEXT_BUCKETS - 1) + 1


def _load_counts(blocks: pa.Table) -> Counts:
    return Counts.total(Counts(*entries) for entries in _unpack_all(blocks, 2))


def _pack_by_group(group_ids: np.ndarray, *columns: np.ndarray) -> dict[int, bytes]:
    order = np.argsort(group_ids, kind="stable")
    group_indices = np.split(order, np.flatnonzero(np.diff(group_ids[order])) + 1)
    return {
        int(group_ids[idx[0]]): _pack(*(c[idx] for c in columns))
        for idx in group_indices
        if len(idx)
    }


def _pack(*columns: np.ndarray) -> bytes:
    """Compress columns with Zstandard, byte-shuffling them first to improve compression."""
    return zstandard.compress(np.column_stack(columns).view(np.uint8).T.tobytes(), 1)


def _unpack(packed: bytes, n_columns: int) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        8 * n_columns, -1
    )
    return byte_planes.T.copy().view(np.uint64).T


def _unpack_all(rows: pa.Table, n_columns: int) -> Iterator[np.ndarray]:
    return (_unpack(packed.as_py(), n_columns) for packed in rows["numbers"])
