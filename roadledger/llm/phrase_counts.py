"""Exact corpus phrase counts, stored as range-partitioned count transducers (see `automata`).

A phrase's key is its language followed by its words. Each task pre-aggregates bounded shards of its
texts into transducers, so even a very common phrase is emitted once per shard. The transducers are
split at fixed boundary keys, and the pieces in each range are merged by summing their weights. The
boundaries are sampled and may fall within a language or among phrases that start with a frequent
word. They only affect partitioning, never the counts.

ASCII letters are lowercased. Spaces and tabs separate words, and no phrase crosses a line break or
any of `.,;:!?`. Words are compared by value rather than by hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    rtrim,
    struct,
    substring_index,
    unhex,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from roadledger.llm.automata import MAX_SHARD_WORDS, Transducer, decode_labels
from roadledger.llm.chunks import (
    as_bytes,
    iter_chunks_with_ids,
    lengths_to_offsets,
    prepare_workers,
)
from roadledger.llm.prefix_sums import with_prefix_sums
from roadledger.operators.skew import Salting
from roadledger.runtime.scratch import materialize, materialize_with_count
from roadledger.runtime.session import shuffle_partitions

UNKNOWN_LANGUAGE = "und"

# Range boundaries are broadcast, so both their count and their key length are capped.
MAX_RANGES = 1 << 21
_CUT_TYPE = np.dtype("S64")

# Above this many ranges, merge into wider ranges first to avoid tiny pieces.
_PIECES_PER_SHARD = 1024
_WORDS_PER_SAMPLE = 4096
_CHUNK_BYTES = 8 << 20

_SPACE, _BREAK = b" \n"
_SEPARATORS = bytes.maketrans(b"\t.,;:!?\v\f\r", b" " + b"\n" * 9)
_SPELLING = bytes(range(256)).lower().translate(_SEPARATORS)

_PIECES = "range long, shard long, labels binary, numbers binary"
_PIECE_FIELDS = pa.schema(
    {
        "range": pa.int64(),
        "shard": pa.int64(),
        "labels": pa.binary(),
        "numbers": pa.binary(),
    }
)


@dataclass(frozen=True)
class PhraseCounts:
    """Counts of the frequent phrases in a corpus.

    Attributes:
        cuts: The lower-bound key of each range except the first.
        transducers: The serialized `labels` and `numbers` of each `range`.
    """

    cuts: Broadcast
    transducers: DataFrame

    def phrases(self) -> DataFrame:
        """Return `lang`, `phrase`, `n_words` and `occurrences`. The empty phrase counts all words."""
        keys = self.transducers.mapInArrow(
            _enumerate_keys, "key binary, n_words int, occurrences long"
        )
        return keys.withColumn("key", col("key").cast("string")).select(
            unhex(substring_index("key", " ", 1)).cast("string").alias("lang"),
            rtrim(expr("substring_index(key, ' ', -n_words - 1)")).alias("phrase"),
            "n_words",
            "occurrences",
        )

    def look_up(self, df: DataFrame, phrase_col: str) -> DataFrame:
        """Add the `occurrences` of each row's phrase in its `lang`, or 0 if it is rare or null.

        Rows are shuffled to their phrase's range. Hot ranges are salted and replicated.
        """
        bounds = self.cuts

        def get_range_ids(keys: pa.Array) -> pa.Array:
            return pa.array(
                bounds.value.searchsorted(as_bytes(keys).astype(_CUT_TYPE), "right")
            )

        key = coalesce(concat(F.hex("lang"), lit(" "), phrase_col, lit(" ")), lit(""))
        lookups = df.select(struct("*").alias("row"), key.cast("binary").alias("key"))
        bucketed = materialize(
            lookups.withColumn("range", arrow_udf(get_range_ids, "long")("key"))
        )
        salting = Salting.of(bucketed, "range")
        grouped_transducers = salting.copy(self.transducers).groupBy(salting.columns)
        cogrouped = (
            salting.spread(bucketed)
            .groupBy(salting.columns)
            .cogroup(grouped_transducers)
        )
        schema = StructType(
            [bucketed.schema["row"], StructField("occurrences", LongType())]
        )
        passthrough_cols = (
            col("row")[name].alias(name) for name in df.drop("occurrences").columns
        )
        return cogrouped.applyInArrow(_look_up_occurrences, schema).select(
            *passthrough_cols, "occurrences"
        )


def count_phrases(
    docs: DataFrame, max_words: int, min_count: int, range_words: int = 1 << 20
) -> PhraseCounts:
    """Count phrases of up to `max_words` per `lang`, keeping those seen at least `min_count` times.

    Overlapping occurrences and duplicate rows are all counted. Null text has no words, a null `lang`
    defaults to `UNKNOWN_LANGUAGE`, other columns are ignored, and empty input produces no phrases. A
    long text spans several shards, and tokenizing it takes about ten times its size in task memory.

    Args:
        range_words: Target number of input words per range. A task needs about 200 bytes per word.
    """
    prepare_workers(docs.sparkSession)
    # `lang` can be any string, so hex-encode it to guarantee a single label.
    lang_tag = concat(F.hex(coalesce("lang", lit(UNKNOWN_LANGUAGE))), lit(" "))
    texts = docs.select(lang_tag.cast("binary").alias("tag"), "text")
    bounds = docs.sparkSession.sparkContext.broadcast(
        _compute_range_bounds(texts, max_words, range_words)
    )

    widths = _range_widths(len(bounds.value) + 1)
    build_shards = partial(
        _build_shards, cuts=bounds, width=widths[0], longest=max_words
    )
    pieces = texts.mapInArrow(build_shards, _PIECES)
    for width, next_width in pairwise(widths):
        pieces = _split_ranges(pieces, bounds, width, next_width)

    def merge_counts(group: pa.Table) -> pa.Table:
        merged = Transducer.union(_deserialize_pieces(group), min_count)
        return pa.table(
            _serialize_pieces([(group["range"][0].as_py(), merged)], shard=0)
        )

    return PhraseCounts(
        bounds, materialize(pieces.groupBy("range").applyInArrow(merge_counts, _PIECES))
    )


@dataclass(frozen=True)
class _ChunkWords:
    """The tokenized words of a chunk of texts.

    Attributes:
        room: For each word, the number of words remaining in its text segment, including itself.
        owners: For each word, the index of its source text.
    """

    labels: pa.Array
    room: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _ChunkWords:
        raw_texts = as_bytes(texts)
        data = np.frombuffer(
            b"\n".join([*raw_texts, b""]).translate(_SPELLING), np.uint8
        )
        is_break = data == _BREAK
        in_word = ~is_break & (data != _SPACE)
        follows_word = np.roll(in_word, 1)
        word_ends = np.flatnonzero(follows_word & ~in_word)
        label_bytes = data[in_word | follows_word]
        label_bytes[label_bytes == _BREAK] = _SPACE

        segment_ends = word_ends.searchsorted(np.flatnonzero(is_break), "right").astype(
            np.int32
        )
        remaining_words = np.repeat(segment_ends, np.diff(segment_ends, prepend=0))
        remaining_words -= np.arange(len(word_ends), dtype=np.int32)
        text_starts = lengths_to_offsets(np.fromiter(map(len, raw_texts), np.int64) + 1)
        n_words = np.diff(word_ends.searchsorted(text_starts))
        text_indices = np.repeat(np.arange(len(raw_texts), dtype=np.int32), n_words)
        return cls(decode_labels(label_bytes), remaining_words, text_indices)


def _compute_range_bounds(
    texts: DataFrame, longest: int, range_words: int
) -> np.ndarray:
    """Return boundary keys that partition the n-grams into ranges of roughly equal size."""
    stride = min(_WORDS_PER_SAMPLE, range_words)
    sampler = partial(_sample_keys, stride=stride, longest=longest)
    sampled_keys = texts.mapInArrow(sampler, "key binary").withColumn(
        "row", monotonically_increasing_id()
    )
    sample, sample_size = materialize_with_count(sampled_keys)
    target_ranges = max(
        sample_size * stride // range_words, shuffle_partitions(texts.sparkSession)
    )
    step = max(math.ceil(sample_size / min(target_ranges, MAX_RANGES)), 1)
    ranked = with_prefix_sums(sample, ["key", "row"], rank=lit(1))
    bounds = ranked.where((col("rank") > 0) & (col("rank") % step == 0)).select("key")
    return np.unique(np.array(bounds.toArrow()["key"].to_pylist(), _CUT_TYPE))


def _sample_keys(
    batches: Iterator[pa.RecordBatch], stride: int, longest: int
) -> Iterator[pa.RecordBatch]:
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for tags, texts in iter_chunks_with_ids(batches):
        words, keys = _ChunkWords.of(texts), []
        for start in np.flatnonzero(
            rng.random(len(words.room), np.float32) * stride < 1
        ):
            labels = words.labels[start : start + min(words.room[start], longest)]
            key = b"".join([tags[words.owners[start]].as_py(), *labels.to_pylist()])
            keys.append(key[: _CUT_TYPE.itemsize])
        yield pa.record_batch({"key": pa.array(keys, pa.binary())})


def _range_widths(n_ranges: int) -> list[int]:
    """Return the number of final ranges that a piece spans at each shuffle stage."""
    n_stages = next(n for n in count(1) if _PIECES_PER_SHARD**n >= n_ranges)
    fanout = math.ceil(n_ranges ** (1 / n_stages))
    return [fanout**level for level in reversed(range(n_stages))]


def _build_shards(
    batches: Iterator[pa.RecordBatch], cuts: Broadcast, width: int, longest: int
) -> Iterator[pa.RecordBatch]:
    shard_ids = count(TaskContext.get().partitionId() << 32)
    bounds = cuts.value[width - 1 :: width]
    shard_size = MAX_SHARD_WORDS - longest
    for tags, texts in iter_chunks_with_ids(batches, _CHUNK_BYTES):
        words = _ChunkWords.of(texts)
        tags = tags.cast(pa.large_binary())
        for start in range(0, len(words.room), shard_size):
            # Overlap the labels, since a shard's last n-grams extend into the next shard.
            span = slice(start, start + shard_size)
            labels = words.labels[start : start + shard_size + longest]
            shard = Transducer.of_shard(
                labels, words.room[span], tags, words.owners[span], longest
            )
            pieces = ((i * width, piece) for i, piece in shard.split(bounds))
            yield _serialize_pieces(pieces, next(shard_ids))
            del shard


def _split_ranges(
    pieces: DataFrame, cuts: Broadcast, width: int, next_width: int
) -> DataFrame:
    """Merge each wide range's pieces in buckets about the size of a final range, then re-split."""

    def merge_and_split(group: pa.Table) -> pa.Table:
        first_range = group["range"][0].as_py()
        bucket_id = group["shard"][0].as_py()
        bounds = cuts.value[
            first_range + next_width - 1 : first_range + width - 1 : next_width
        ]
        parts = Transducer.union(_deserialize_pieces(group)).split(bounds)
        return pa.table(
            _serialize_pieces(
                ((first_range + i * next_width, part) for i, part in parts), bucket_id
            )
        )

    bucketed = pieces.withColumn("shard", pmod(xxhash64("shard"), lit(width)))
    return bucketed.groupBy("range", "shard").applyInArrow(merge_and_split, _PIECES)


def _enumerate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
        for n_words, (keys, weights) in enumerate(_deserialize_pieces(row)[0].paths()):
            lengths = np.full(len(keys), n_words, np.int32)
            columns = {
                "key": keys.cast(pa.binary()),
                "n_words": lengths,
                "occurrences": weights,
            }
            yield pa.record_batch(columns)


def _look_up_occurrences(asked: pa.Table, known: pa.Table) -> pa.Table:
    weights = np.zeros(asked.num_rows, np.int64)
    for transducer in _deserialize_pieces(known):
        weights += transducer.compose(asked["key"].combine_chunks())
    return pa.table({"row": asked["row"], "occurrences": weights})


def _serialize_pieces(
    pieces: Iterable[tuple[int, Transducer]], shard: int
) -> pa.RecordBatch:
    rows = [(range_id, shard, *piece.pack()) for range_id, piece in pieces]
    return pa.record_batch(list(map(list, zip(*rows))), schema=_PIECE_FIELDS)


def _deserialize_pieces(pieces: pa.Table | pa.RecordBatch) -> list[Transducer]:
    serialized = zip(pieces["labels"], pieces["numbers"])
    return [
        Transducer.unpack(labels.as_py(), numbers.as_py())
        for labels, numbers in serialized
    ]
