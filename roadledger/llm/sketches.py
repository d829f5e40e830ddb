"""Document fingerprinting with scaled MinHash sketches, using only DataFrame operations.

A sketch retains every shingle whose hash falls in the lowest `1 / scale` of the hash space, so it
grows with the text and shingles are sampled consistently across texts. The fraction of one sketch
found in another therefore estimates containment, even for a paragraph within a book, and the union
of two sketches is the sketch of both texts (Broder, "On the resemblance and containment of
documents", 1997).

A sketch is a sorted array of longs. A text of about `scale` words or fewer may retain no shingles.
Its sketch then falls back to a single negative hash of all its words, so it matches only its
duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    avg,
    col,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from roadledger.llm.corpus import evaluate_once, split_words
from roadledger.runtime.scratch import materialize


def compute_sketch(text: Column, scale: int = 8, shingle_words: int = 5) -> Column:
    """Compute the sketch of the full text, ignoring case and whitespace differences.

    Null, empty and blank texts all have the same sketch.
    """
    if scale < 2:
        raise ValueError("scale must be at least 2")

    def build_sketch(hashes: Column) -> Column:
        windows = F.slice(hashes, 1, greatest(size(hashes) - shingle_words + 1, lit(0)))
        shingles = transform(
            windows,
            lambda _, pos: xxhash64(*(hashes[pos + i] for i in range(shingle_words))),
        )
        sampled = F.filter(
            shingles, lambda value: (value >= 0) & (value <= (2**64 - 1) // scale)
        )
        fallback = array(xxhash64(hashes).bitwiseOR(-(2**63)))
        return evaluate_once(
            sort_array(array_distinct(sampled)),
            lambda sketch: when(size(sketch) > 0, sketch).otherwise(fallback),
        )

    word_hashes = transform(split_words(lower(text)), lambda word: xxhash64(word))
    return evaluate_once(word_hashes, build_sketch)


def with_sketches(docs: DataFrame, scale: int = 8, shingle_words: int = 5) -> DataFrame:
    """Add a `sketch` column computed from each row's full `text`, without a shuffle.

    Null text is treated as empty, duplicate rows get identical sketches, and an empty input
    returns no rows.
    """
    return docs.withColumn("sketch", compute_sketch(col("text"), scale, shingle_words))


def sketch_to_hex(sketch: Column) -> Column:
    """Encode the sketch as a string with 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def merge_sketches(first: Column, second: Column) -> Column:
    """Return the sorted union of two sketches, which represents both texts."""
    return sort_array(array_union(first, second))


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of the first text's shingles that occur in the second."""
    return size(array_intersect(part, whole)) / size(part)


def likeness(first: Column, second: Column) -> Column:
    """Return the overlap coefficient (0 to 1): the smaller sketch's containment in the larger."""
    return size(array_intersect(first, second)) / least(size(first), size(second))


def containment_in_corpus(docs: DataFrame, corpus: DataFrame) -> DataFrame:
    """Estimate each document's containment in the corpus, returning (`doc_id`, `containment`).

    Both inputs need a `sketch` column. The corpus sketches are merged into a table of hashes, so
    the corpus can be any size. Rows that share an ID are also merged. Containment in an empty
    corpus is 0.
    """
    lookup = corpus.select(
        explode("sketch").alias("hash"), lit(1).alias("found")
    ).distinct()
    doc_hashes = docs.select("doc_id", explode("sketch").alias("hash")).distinct()
    joined = doc_hashes.join(materialize(lookup), "hash", "left")
    return joined.groupBy("doc_id").agg(avg(zeroifnull("found")).alias("containment"))
