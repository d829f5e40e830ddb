"""Tests for threshold-scaled (FracMinHash) sketches against the shingle sets they approximate."""

import random

import pytest
from pyspark.sql.functions import col, xxhash64

from roadledger.llm import sketches
from roadledger.llm.sketches import (
    containment,
    likeness,
    merge_sketches,
    compute_sketch,
    with_sketches,
)
from tests.compare import rows_of
from tests.llm.samples import frame, prose, split_words

RANDOM = random.Random(0)
BOOK = prose(RANDOM, 20_000)
OTHER = prose(RANDOM, 2000)
CHAPTER = " ".join(split_words(BOOK)[-2000:])


def evaluate_on_sketches(spark, func, *texts):
    columns = [f"text_{i}" for i in range(len(texts))]
    df = frame(spark, [texts], ", ".join(f"{name} string" for name in columns))
    return df.select(func(*(compute_sketch(col(name)) for name in columns))).first()[0]


def test_sketch_equals_shingle_hashes_below_threshold(spark):
    words = split_words(OTHER.lower())
    shingles_df = frame(
        spark,
        zip(*(words[i:] for i in range(5))),
        ", ".join(f"w{i} string" for i in range(5)),
    )
    hashes = rows_of(shingles_df.select(xxhash64(*map(xxhash64, shingles_df.columns))))
    expected = sorted({value for (value,) in hashes if 0 <= value < 2**64 // 8})
    assert evaluate_on_sketches(spark, lambda sketch: sketch, OTHER) == expected


def test_containment_between_texts_of_very_different_lengths(spark):
    assert evaluate_on_sketches(spark, containment, CHAPTER, BOOK) == 1
    assert evaluate_on_sketches(spark, containment, BOOK, CHAPTER) == pytest.approx(
        0.1, abs=0.02
    )
    assert evaluate_on_sketches(
        spark, likeness, BOOK, f"{OTHER} {CHAPTER}"
    ) == pytest.approx(0.5, abs=0.07)
    assert evaluate_on_sketches(spark, likeness, BOOK, OTHER) == 0


def test_containment_in_merged_sketches(spark):
    def containment_in_union(sketch, first, second):
        return containment(sketch, merge_sketches(first, second))

    assert (
        evaluate_on_sketches(
            spark, containment_in_union, f"{OTHER} {CHAPTER}", BOOK, OTHER
        )
        > 0.99
    )
    corpus = with_sketches(frame(spark, [(1, BOOK), (2, OTHER)]))
    docs = with_sketches(
        frame(spark, [(3, f"{OTHER} {CHAPTER}"), (4, prose(RANDOM, 500))])
    )
    actual = dict(rows_of(sketches.containment_in_corpus(docs, corpus)))
    assert actual == pytest.approx({3: 1, 4: 0}, abs=0.01)


def test_short_texts_match_only_normalized_duplicates(spark):
    assert evaluate_on_sketches(spark, likeness, "Two words", "two\nwords") == 1
    assert evaluate_on_sketches(spark, likeness, "two words", "other words") == 0
    assert evaluate_on_sketches(spark, likeness, None, " ") == 1
    assert evaluate_on_sketches(spark, likeness, None, BOOK) == 0


def test_edge_case_rows_share_fingerprint_iff_words_match(unruly, unruly_rows):
    rows = rows_of(
        with_sketches(unruly).select("text", sketches.sketch_to_hex(col("sketch")))
    )
    pairs = {
        (tuple(split_words(text, lower=True)), fingerprint)
        for text, fingerprint in rows
    }
    assert len(rows) == len(unruly_rows)
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
