"""Pack documents into as few training sequences as possible, splitting only oversized documents.

Packing is planned on the histogram of piece lengths (see `configurations`), which has at most one
entry per token of capacity. Each piece is then assigned a slot based on its rank by length, so the
plan is global while each task processes only its own pieces, even if the lengths are skewed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
)

from roadledger.llm.chunks import (
    iter_chunks_with_ids,
    lengths_to_offsets,
    prepare_workers,
)
from roadledger.llm.configurations import Configuration, plan_sequences
from roadledger.llm.tokenizing import ID_TYPE, broadcast_tokenizer
from roadledger.operators.ordered import OrderedGroups, row_number
from roadledger.runtime.scratch import materialize

CAPACITY = 4096

# A run assigns the pieces of `length` ranked `first_rank` to `last_rank` to consecutive sequences
# starting at `first_sequence`. Every sequence gets `each` pieces, starting at `first_offset`.
_RUN_COLUMNS = (
    "length",
    "first_rank",
    "last_rank",
    "each",
    "first_sequence",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each text, append `end_id` and split it into pieces of at most `capacity` tokens.

    Returns `doc_id`, the zero-based `piece` index, its `start` offset in the document, `length`,
    and `ids` as little-endian unsigned 32-bit integers. Null text yields only `end_id`. Each row is
    treated as a separate document, even if its ID is null or duplicated.
    """
    prepare_workers(docs.sparkSession)
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    piece_bytes = capacity * ID_TYPE.itemsize

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, texts in iter_chunks_with_ids(batches):
            encoded = tokenizer.value.encoder.encode(texts, end_id)
            pieces = [
                [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
                for ids in encoded
            ]
            yield pa.record_batch(
                {"doc_id": doc_ids, "cut": pa.array(pieces, pa.list_(pa.binary()))}
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    encoded = texts.mapInArrow(encode_batches, "doc_id long, cut array<binary>")
    return encoded.select("doc_id", posexplode("cut").alias("piece", "ids")).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        (octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


def assign_sequences(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and the `offset` within that sequence, both zero-based and without gaps.

    Requires `doc_id`, `piece` and a `length` between 1 and `capacity`; a null or out-of-range length
    raises an error. Duplicate rows get separate slots, and empty input produces no sequences.
    """
    sort_keys = ["length", "doc_id", "piece", "copy"]
    # Duplicate rows are interchangeable, so any unique ID allows splitting them across partitions.
    tiebreaker = monotonically_increasing_id().alias("copy")
    materialized = materialize(
        pieces.select(*sort_keys[:3], tiebreaker, struct("*").alias("row"))
    )
    histogram = _build_length_histogram(materialized, capacity)
    runs = pieces.sparkSession.createDataFrame(
        _build_run_table(plan_sequences(histogram), histogram)
    )
    ranked = (
        OrderedGroups.of(materialized, [], sort_keys).annotate(rank=row_number()).rows
    )
    in_run = col("rank").between(col("first_rank"), col("last_rank"))
    # Safe to broadcast: the run count is bounded by the solver's steps, a few per token of capacity.
    with_runs = ranked.join(broadcast(runs), "length").where(in_run)
    slot = struct(
        expr("first_sequence + (rank - first_rank) DIV each").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % each * length").alias("offset"),
    )
    passthrough_names = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    passthrough_cols = [col("row")[name].alias(name) for name in passthrough_names]
    return with_runs.withColumn("slot", slot).select(*passthrough_cols, "slot.*")


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its pieces' `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _build_length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length = when(col("length").between(1, capacity), col("length")).otherwise(0)
    lengths, counts = pieces.groupBy(length).count().toArrow().columns
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[lengths.to_numpy()] = counts.to_numpy()
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces have no length from 1 to {capacity}")
    return histogram


def _build_run_table(plan: Counter[Configuration], histogram: np.ndarray) -> pa.Table:
    runs = []
    ranks = lengths_to_offsets(histogram)
    first_sequence = 0
    for configuration, n_sequences in plan.items():
        offset = 0
        for length, pieces_per_sequence in configuration:
            first_rank = ranks[length] + 1
            ranks[length] += pieces_per_sequence * n_sequences
            runs.append(
                (
                    length,
                    first_rank,
                    ranks[length],
                    pieces_per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += pieces_per_sequence * length
        first_sequence += n_sequences
    return pa.table(
        list(np.array(runs, np.int64).reshape(-1, len(_RUN_COLUMNS)).T),
        names=_RUN_COLUMNS,
    )
