"""Token ID storage that compresses each document separately with a shared Zstandard dictionary.

Short documents compress poorly on their own, while multi-document blocks must be decompressed in
full. A dictionary trained on the corpus allows random access to a document with one small read, at
close to the compression ratio of a block.

Store layout:

    dictionary.zdict   compression dictionary, trained on serialized token ID arrays
    shards/*.bin       magic number, dictionary SHA-256, then one frame per document
    index/             Parquet: doc_id, start, n_tokens, shard, offset, n_bytes
    manifest.json      dictionary SHA-256 and token ID dtype; written last

Shards sorted by name hold the documents in ascending `doc_id` order. Each task attempt writes to
unique file names and only committed attempts are indexed, so a lost executor leaves at worst an
orphaned file. Shards are opened with `pyarrow.fs`, which must be able to access the folder.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from roadledger.llm.chunks import (
    Columns,
    iter_chunks_with_ids,
    lengths_to_offsets,
    with_text_columns,
)
from roadledger.llm.prefix_sums import with_prefix_sums
from roadledger.llm.tokenizing import ID_TYPE, broadcast_tokenizer
from roadledger.runtime.filesystem import Folder
from roadledger.runtime.scratch import materialize, scratch_scope
from roadledger.runtime.session import shuffle_partitions
from roadledger.runtime.workers import ship_library

MAGIC = b"TOKZDIC1"

_DICTIONARY = "dictionary.zdict"
_MANIFEST = "manifest.json"
_INDEX_SCHEMA = (
    "doc_id long, start long, n_tokens long, shard string, offset long, n_bytes long"
)
_READ_SCHEMA = "doc_id long, start long, ids binary"

# Maximum excerpt length per sampled text. Excerpts are split into examples the size of short docs.
_EXCERPT_CHARS = 8192
_EXAMPLE_BYTES = 2048

# Minimum number of examples and bytes that Zstandard needs to train a dictionary.
_MIN_EXAMPLES = 8
_MIN_BYTES = 1024

_MAX_READ_BYTES = 4 << 20


@dataclass(frozen=True)
class Codec:
    """Converts token ID arrays to and from frames. An empty dictionary means plain Zstandard."""

    dictionary: bytes
    id_type: str

    @property
    def digest(self) -> bytes:
        return hashlib.sha256(self.dictionary).digest()

    @property
    def header(self) -> bytes:
        return MAGIC + self.digest

    def compress(self, documents: list[bytes], level: int) -> list[bytes]:
        compressor = zstandard.ZstdCompressor(
            level, self._shared(), write_checksum=True, write_dict_id=False
        )
        return [
            compressor.compress(_cast_ids(ids, ID_TYPE, self.id_type))
            for ids in documents
        ]

    def decompress(self, frames: list[bytes]) -> list[bytes]:
        decompressor = zstandard.ZstdDecompressor(self._shared())
        return [
            _cast_ids(decompressor.decompress(frame), self.id_type, ID_TYPE)
            for frame in frames
        ]

    def _shared(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    dictionary_bytes: int = 110 << 10,
    sample_size: int = 4096,
    level: int = 3,
    shard_bytes: int = 256 << 20,
) -> None:
    """Tokenize every text, append `end_id`, and write the results to a new token store.

    The folder must not already contain a store. A null text is stored as just `end_id`. Null
    document IDs sort first, and rows with duplicate IDs are all stored, ordered by text hash.
    An empty input produces an empty store.

    Args:
        sample_size: Number of documents used to train the dictionary. They are hash-sampled from
            the whole table regardless of length, and each contributes a bounded excerpt. Affects
            only the size of the store. A corpus of a few kilobytes is too small to train on and is
            used directly as the dictionary.
        shard_bytes: Size at which the writer rolls over to a new shard.
    """
    spark = docs.sparkSession
    target = Folder(docs.sparkSession, folder)
    if target.exists(_DICTIONARY):
        raise FileExistsError(f"{folder} holds a token store, or the beginning of one")
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    texts = docs.select(col("doc_id").cast("long"), "text")
    codec = _train_codec(texts, tokenizer, end_id, dictionary_bytes, sample_size)
    target.publish_bytes(_DICTIONARY, codec.dictionary)
    target.make("shards")

    encode = partial(
        _encode_frames, tokenizer=tokenizer, end_id=end_id, codec=codec, level=level
    )
    write = partial(
        _write_shards, uri=target.uri, header=codec.header, shard_bytes=shard_bytes
    )
    # Sorting by the hash as well lets the range partitioner split a heavily skewed doc_id.
    sorted_docs = texts.orderBy("doc_id", xxhash64("text"))
    with scratch_scope():
        index = materialize(
            sorted_docs.mapInArrow(
                lambda batches: write(encode(batches)), _INDEX_SCHEMA
            )
        )
        _with_global_token_offsets(index).write.parquet(f"{target.path}/index")
    manifest = {
        "dictionary_sha256": codec.digest.hex(),
        "id_type": codec.id_type,
        "end_id": end_id,
    }
    target.publish_text(_MANIFEST, json.dumps(manifest))


def read_tokens(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read the stored documents as `doc_id`, `start` (global token offset) and `ids`.

    `ids` holds little-endian unsigned 32-bit integers. `where` is a predicate on the index, and
    only the frames of matching documents are read. The read fails on a corrupt frame, or on a
    dictionary or shard that doesn't belong to the store.
    """
    ship_library(spark)
    source = Folder(spark, folder)
    manifest = json.loads(source.read_text(_MANIFEST))
    codec = Codec(source.read_bytes(_DICTIONARY), manifest["id_type"])
    if codec.digest.hex() != manifest["dictionary_sha256"]:
        raise ValueError(f"{folder} was written with another dictionary")
    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{source.path}/index")
    filtered_index = index if where is None else index.where(where)
    # Index rows are tiny compared to frames, so shuffle them to give tasks contiguous byte ranges.
    offset_bucket = floor(col("offset") / _MAX_READ_BYTES)
    repartitioned = filtered_index.repartition(
        shuffle_partitions(spark), "shard", offset_bucket
    )
    sorted_index = repartitioned.sortWithinPartitions("shard", "offset")
    return sorted_index.mapInArrow(
        partial(_read_frames, uri=source.uri, codec=codec), _READ_SCHEMA
    )


def _train_codec(
    texts: DataFrame,
    tokenizer: Broadcast,
    end_id: int,
    dictionary_bytes: int,
    sample_size: int,
) -> Codec:
    id_type = "<u2" if max(end_id, tokenizer.value.highest_id()) < 1 << 16 else "<u4"
    row_hash = xxhash64("doc_id", "text")
    sample_key = pmod(row_hash, lit(max(texts.count(), 1))).alias("draw")
    start = pmod(row_hash, greatest(length("text") - _EXCERPT_CHARS, lit(0)) + 1) + 1
    excerpt = substring("text", start.cast("int"), _EXCERPT_CHARS).alias("text")
    candidates = texts.select(sample_key, excerpt).where(col("draw") < 2 * sample_size)
    sample = candidates.orderBy("draw", "text").limit(sample_size)

    def encode(chunk: pa.Array) -> Columns:
        return {"ids": tokenizer.value.encoder.encode(chunk, end_id)}

    encoded = (
        with_text_columns(sample, encode, "ids binary").select("ids").toArrow()["ids"]
    )
    examples = [
        serialized[start : start + _EXAMPLE_BYTES]
        for serialized in (
            _cast_ids(ids, ID_TYPE, id_type) for ids in encoded.to_pylist()
        )
        for start in range(0, len(serialized), _EXAMPLE_BYTES)
    ]
    if len(examples) < _MIN_EXAMPLES or sum(map(len, examples)) < _MIN_BYTES:
        return Codec(b"".join(examples)[:dictionary_bytes], id_type)
    dictionary = zstandard.train_dictionary(dictionary_bytes, examples, k=256, d=6)
    return Codec(dictionary.as_bytes(), id_type)


def _encode_frames(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Broadcast,
    end_id: int,
    codec: Codec,
    level: int,
) -> Iterator[tuple[pa.Array, np.ndarray, list[bytes]]]:
    """Yield (document IDs, token counts, compressed frames) for each chunk of documents."""
    for doc_ids, texts in iter_chunks_with_ids(batches):
        encoded = tokenizer.value.encoder.encode(texts, end_id)
        n_tokens = np.fromiter(map(len, encoded), np.int64) // ID_TYPE.itemsize
        yield doc_ids, n_tokens, codec.compress(encoded, level)


def _write_shards(
    chunks: Iterator[tuple], uri: str, header: bytes, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write frames to shards and yield their index rows, with `start` relative to the shard."""
    fs, path = _resolve_filesystem(uri)
    for shard_num, first_chunk in enumerate(chunks):
        name = f"{TaskContext.get().partitionId():08d}-{shard_num:05d}-{uuid.uuid4().hex[:12]}.bin"
        with fs.open_output_stream(f"{path}/shards/{name}") as shard:
            size, token_offset = shard.write(header), 0
            for doc_ids, n_tokens, frames in chain([first_chunk], chunks):
                n_bytes = np.fromiter(map(len, frames), np.int64)
                shard.write(b"".join(frames))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": token_offset + lengths_to_offsets(n_tokens)[:-1],
                        "n_tokens": n_tokens,
                        "shard": pa.repeat(name, len(frames)),
                        "offset": size + lengths_to_offsets(n_bytes)[:-1],
                        "n_bytes": n_bytes,
                    }
                )
                size, token_offset = size + n_bytes.sum(), token_offset + n_tokens.sum()
                if size >= shard_bytes:
                    break


def _with_global_token_offsets(index: DataFrame) -> DataFrame:
    sizes = index.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    offsets = with_prefix_sums(sizes, ["shard"], shard_start=col("size"))
    rebased = index.join(offsets, "shard").withColumn(
        "start", col("start") + col("shard_start")
    )
    return rebased.select(index.columns).sortWithinPartitions("shard", "offset")


def _read_frames(
    batches: Iterator[pa.RecordBatch], uri: str, codec: Codec
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(uri)
    for entries in (run for batch in batches for run in _coalesce_reads(batch)):
        name = entries["shard"][0].as_py()
        offsets = lengths_to_offsets(entries["n_bytes"].to_numpy()).tolist()
        with fs.open_input_file(f"{path}/shards/{name}") as shard:
            if shard.read_at(len(codec.header), 0) != codec.header:
                raise ValueError(f"shard {name} was written with another dictionary")
            data = shard.read_at(offsets[-1], entries["offset"][0].as_py())
        ids = codec.decompress(
            [data[start:end] for start, end in zip(offsets, offsets[1:])]
        )
        yield entries.select(["doc_id", "start"]).append_column(
            "ids", pa.array(ids, pa.binary())
        )


def _coalesce_reads(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group sorted index rows into runs of contiguous frames, each fetched in one bounded read."""
    offsets = index["offset"].to_numpy()
    sizes = index["n_bytes"].to_numpy()
    shards = index["shard"].dictionary_encode().indices.to_numpy()
    buckets = (
        np.cumsum(index["n_tokens"].to_numpy()) * ID_TYPE.itemsize // _MAX_READ_BYTES
    )
    is_split = (
        (np.diff(offsets) != sizes[:-1])
        | (np.diff(shards) != 0)
        | (np.diff(buckets) != 0)
    )
    splits = np.flatnonzero(is_split) + 1
    return (
        index[start:end] for start, end in zip([0, *splits], [*splits, index.num_rows])
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop URI, mapping `s3a` and `s3n` to `s3`."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _cast_ids(
    ids: bytes, source_dtype: str | np.dtype, target_dtype: str | np.dtype
) -> bytes:
    return np.frombuffer(ids, source_dtype).astype(target_dtype).tobytes()
