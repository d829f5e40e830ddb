"""Pass texts to vectorized Python functions in chunks of bounded size.

Texts are never split across chunks, so task memory is proportional to the chunk size or the
longest text, whichever is larger. Null texts are passed as empty strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadledger.llm.corpus import with_struct_fields
from roadledger.runtime.workers import ship_library

CHUNK_BYTES = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = dict[str, np.ndarray | pa.Array | list]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and limit the Arrow batch size, unless already configured.

    Batches are kept small because both the JVM and its Python workers hold several off-heap.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 8 * CHUNK_BYTES)


def text_struct(
    spark: SparkSession,
    func: Callable[[pa.Array], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
    shares_worker: bool = False,
) -> Column:
    """Apply `func` to chunks of `text` in an Arrow UDF, returning one struct per text.

    By default the UDF is marked nondeterministic, so Spark doesn't duplicate it for a downstream
    filter on one of its fields. `shares_worker` leaves it deterministic, so that adjacent UDFs can
    run in the same Python worker.
    """
    prepare_workers(spark)
    arrow_schema = _arrow_schema(schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = map(func, _batch_chunks(texts, chunk_bytes))
        batches = [pa.record_batch(columns, arrow_schema) for columns in results]
        return pa.concat_batches(batches).to_struct_array()

    udf = arrow_udf(process_batch, schema)
    return (udf if shares_worker else udf.asNondeterministic())("text")


def with_text_columns(
    docs: DataFrame, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the fields of a `text_struct` as columns."""
    return with_struct_fields(docs, text_struct(docs.sparkSession, func, schema))


def map_text_partitions(
    docs: DataFrame,
    func: Callable[[Iterator[pa.Array]], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `func` to each partition's text chunks. It may produce any number of rows."""
    prepare_workers(docs.sparkSession)
    arrow_schema = _arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in _batch_chunks(batch[0], chunk_bytes)
        )
        return (pa.record_batch(columns, arrow_schema) for columns in func(chunks))

    return docs.select("text").mapInArrow(process_partition, schema)


def iter_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `chunk_bytes`, overshooting by less than the last text."""
    texts = texts.fill_null("") if texts.null_count else texts
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    boundaries = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // chunk_bytes)) + 1
    for start, end in zip([0, *boundaries], [*boundaries, len(texts)]):
        yield texts[start:end]


def iter_chunks_with_ids(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 2 * CHUNK_BYTES
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Split (id, text) record batches into chunks, yielding the ids and texts of each."""
    for ids, texts in (batch.columns for batch in batches):
        for chunk in _batch_chunks(texts, chunk_bytes):
            yield ids[: len(chunk)], chunk
            ids = ids[len(chunk) :]


def as_bytes(texts: pa.Array) -> np.ndarray:
    """Return the texts as an object array of UTF-8 `bytes`."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def _batch_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Yield a batch's chunks, then release unused Arrow memory because workers are reused."""
    yield from iter_chunks(texts, chunk_bytes)
    pa.default_memory_pool().release_unused()


def _arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))
