"""Extract the main text of web pages using a wrapper inferred for each host.

Each task generalizes its pages into one partial wrapper per host (see `wrappers`). Only the partial
wrappers are shuffled, and they are merged in two stages to tolerate host skew. A second pass aligns
each page with its host's wrapper and selects the article (see `articles`).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    struct,
)

from roadledger.llm import wrappers
from roadledger.llm.articles import extract_main_text
from roadledger.llm.chunks import CHUNK_BYTES, as_bytes, iter_chunks
from roadledger.llm.markup import parse
from roadledger.llm.url_rules import extract_host
from roadledger.llm.wrappers import Pattern
from roadledger.operators.frames import union_all
from roadledger.operators.skew import Salting
from roadledger.runtime.scratch import materialize
from roadledger.runtime.workers import ship_library

# Broadcast wrappers up to this total size to avoid shuffling the pages.
MAX_BROADCAST_BYTES = 32 << 20

_PARTIAL = "host string, part long, wrapper string"
_HOSTS_IN_MEMORY = 512
_PARTITIONS_PER_MERGE = 512
_PAGES_PER_SLICE = 64


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one (`host`, `wrapper`) row per host, inferred from all of its pages.

    Pages with a null or malformed `url` are grouped under the empty host, and null `html` is
    treated as an empty page. Duplicate pages do not cause text to be marked as constant. Empty
    input produces no wrappers.
    """
    ship_library(pages.sparkSession)
    merged = pages.select(extract_host(col("url")), "html").mapInArrow(
        _infer_partition_wrappers, _PARTIAL
    )
    for keys in (["host", floor(col("part") / _PARTITIONS_PER_MERGE)], ["host"]):
        sorted_partials = merged.repartition(*keys).sortWithinPartitions(
            "host", "part", "wrapper"
        )
        merged = sorted_partials.mapInArrow(_merge, _PARTIAL)
    return materialize(merged.drop("part"))


def extract_text(pages: DataFrame, site_wrappers: DataFrame) -> DataFrame:
    """Add `text` (the page's article) and `n_chars` (its length in code points).

    Every row, including duplicates, is extracted from its full `html`, regardless of length or
    nesting depth. The text is empty if there is no article, as with null `html`. Ties between
    candidate articles go to the first. If a host has no wrapper, extraction falls back to the
    page's own markup. Empty input produces empty output.

    Each task receives a wrapper once: by broadcast if the total size is small enough, otherwise as
    a row sorted before its host's pages.
    """
    ship_library(pages.sparkSession)
    df = pages.select(extract_host(col("url")).alias("host"), struct("*").alias("page"))
    total_bytes = site_wrappers.agg(
        F.sum(octet_length("wrapper") + octet_length("host"))
    ).first()[0]
    if (total_bytes or 0) <= MAX_BROADCAST_BYTES:
        wrappers_by_host = dict(site_wrappers.select("host", "wrapper").collect())
        df = df.withColumn("wrapper", lit(None).cast("string"))
    else:
        wrappers_by_host = {}
        salting = Salting.of(df, "host", _PAGES_PER_SLICE)
        salted = union_all([salting.copy(site_wrappers), salting.spread(df)])
        df = salted.repartition(*salting.columns).sortWithinPartitions(
            "host", isnull("wrapper")
        )
    broadcast_wrappers = pages.sparkSession.sparkContext.broadcast(wrappers_by_host)

    def extract_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return _extract_main_texts(batches, broadcast_wrappers.value)

    text = arrow_udf(extract_batches, "string").asNondeterministic()(
        "host", "wrapper", "page.html"
    )
    extracted = df.withColumn("text", text).where(isnotnull("text"))
    passthrough_cols = (
        col("page")[name].alias(name) for name in pages.drop("text", "n_chars").columns
    )
    return extracted.select(
        *passthrough_cols, "text", length("text").cast("long").alias("n_chars")
    )


def _infer_partition_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()

    def iter_partial_wrappers() -> Iterator[tuple[str, int, Pattern]]:
        cache: dict[str, Pattern] = {}
        for hosts, pages in (batch.columns for batch in batches):
            for host, page in zip(
                _decode_strings(hosts), map(parse, _decode_strings(pages))
            ):
                cached = cache.pop(host, None)
                cache[host] = (
                    wrappers.absorb(cached, page)
                    if cached
                    else wrappers.build_pattern(page)
                )
                if len(cache) > _HOSTS_IN_MEMORY:
                    lru_host = next(iter(cache))
                    yield lru_host, partition_id, cache.pop(lru_host)
        yield from ((host, partition_id, wrapper) for host, wrapper in cache.items())

    return _to_record_batches(iter_partial_wrappers())


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_merged_wrappers() -> Iterator[tuple[str, int, Pattern]]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for host, partials in groupby(rows, lambda row: row["host"]):
            first_row = next(partials)
            wrapper = wrappers.loads(first_row["wrapper"])
            for row in partials:
                wrappers.generalize(wrapper, wrappers.loads(row["wrapper"]))
            yield host, first_row["part"], wrapper

    return _to_record_batches(iter_merged_wrappers())


def _to_record_batches(
    found: Iterable[tuple[str, int, Pattern]],
) -> Iterator[pa.RecordBatch]:
    rows = (
        {"host": host, "part": part, "wrapper": wrappers.dumps(w)}
        for host, part, w in found
    )
    while batch_rows := list(islice(rows, _HOSTS_IN_MEMORY)):
        yield pa.RecordBatch.from_pylist(batch_rows)


def _extract_main_texts(
    batches: Iterator[tuple], wrappers_by_host: dict[str, str]
) -> Iterator[pa.Array]:
    """Extract each page's text. Rows that carry the wrapper for subsequent pages produce null."""

    @lru_cache(_HOSTS_IN_MEMORY)
    def load_broadcast_wrapper(host: str) -> Pattern | None:
        return (
            wrappers.loads(wrappers_by_host[host]) if host in wrappers_by_host else None
        )

    inline_wrappers = {}
    for columns in batches:
        texts = []
        for host, wrapper, html in zip(*map(_decode_strings, columns)):
            if wrapper:
                inline_wrappers = {host: wrappers.loads(wrapper)}
                texts.append(None)
            else:
                texts.append(
                    extract_main_text(
                        html, inline_wrappers.get(host) or load_broadcast_wrapper(host)
                    )
                )
        yield pa.array(texts, pa.string())


def _decode_strings(values: pa.Array) -> Iterator[str]:
    for chunk in iter_chunks(values, CHUNK_BYTES):
        yield from (value.decode(errors="replace") for value in as_bytes(chunk))
