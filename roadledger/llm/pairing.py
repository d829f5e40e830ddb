"""Pair each document with the text and sketch of its neighbour by ID, shuffling the texts once."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    desc,
    from_json,
    get,
    lead,
    lit,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from roadledger.llm.sketches import with_sketches
from roadledger.runtime.session import shuffle_partitions

RANGES_PER_PARTITION = 16
MAX_RANGES = 200_000


def sketch_with_next(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text`, `sketch` and a `next` struct with the next row's text and sketch.

    Rows are ordered by descending ID, and the last row wraps around to the first. Null IDs sort
    last, ties are broken by text, and null text is treated as empty. Other columns are ignored, and
    empty input produces empty output.
    """
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    range_window = Window.partitionBy("range").orderBy("guest", desc("doc_id"), "text")
    # Compute sketches after repartitioning so that only the texts are shuffled.
    sketched = with_sketches(_assign_id_ranges(texts).repartition("range"))
    paired = sketched.withColumn(
        "next", lead(struct("text", "sketch")).over(range_window)
    )
    return paired.where(~col("guest")).select("doc_id", "text", "sketch", "next")


def _assign_id_ranges(texts: DataFrame) -> DataFrame:
    """Assign rows to ID ranges whose upper bounds are existing IDs, ending with the maximum ID.

    A boundary document is the successor of the lowest-ID document in the range above (the maximum
    ID wraps around to the first range). It is replicated to that range and flagged as `guest`, so a
    single shuffle is enough.
    """
    target_ranges = min(
        MAX_RANGES, RANGES_PER_PARTITION * shuffle_partitions(texts.sparkSession)
    )
    n_rows, max_id = texts.agg(count("*"), F.max("doc_id")).first()
    is_sampled = pmod(xxhash64("doc_id"), lit(max(n_rows // target_ranges, 1))) == 0
    sampled_ids = (
        texts.where(is_sampled & (col("doc_id") < max_id)).select("doc_id").distinct()
    )
    bounds = [
        *sorted(row.doc_id for row in sampled_ids.limit(2 * target_ranges).collect()),
        max_id,
    ]
    bounds_col = from_json(lit(json.dumps(bounds)), "array<long>")

    def binary_search_step(index: Column, step: Column) -> Column:
        exceeds_bound = get(bounds_col, index + step - 1) < col("doc_id")
        return when(exceeds_bound, index + step).otherwise(index)

    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length()))])
    bucketed = texts.withColumn("home", aggregate(steps, lit(0), binary_search_step))
    range_id = col("home")
    is_boundary = get(bounds_col, range_id).eqNullSafe(col("doc_id"))
    ranges = when(is_boundary, array(range_id, (range_id + 1) % len(bounds))).otherwise(
        array(range_id)
    )
    exploded = bucketed.select(
        "doc_id", "text", posexplode(ranges).alias("guest", "range")
    )
    return exploded.withColumn("guest", col("guest") == 1)
