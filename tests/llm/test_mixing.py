"""Tests for source mixing: exact targets, totals within tolerance and unbiased sampling."""

import math
import random
from collections import Counter, defaultdict

import pytest

from roadledger.llm import queries
from roadledger.llm.corpus import read_documents
from roadledger.llm.mixing import (
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
    plan_mix_from_sizes,
)
from tests.compare import assert_rows_equal, rows_of, fetch_sql_rows
from tests.llm.samples import frame, split_words


def redistribute_excess(sizes, weights):
    """Cap the per-source targets and redistribute the excess until none exceeds its cap."""
    targets, uncapped, budget = {}, dict(weights), sum(sizes.values())
    while over_cap := [
        s
        for s in uncapped
        if budget * uncapped[s] / sum(uncapped.values()) > 3 * sizes[s]
    ]:
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            budget -= targets[source]
            del uncapped[source]
    return targets | {
        source: budget * uncapped[source] / sum(uncapped.values())
        for source in uncapped
    }


@pytest.mark.parametrize("folder", ["small_dir", "large_dir", "odd_corpus"])
def test_source_totals_are_within_half_a_document_of_target(spark, request, folder):
    folder = request.getfixturevalue(folder)
    source_sizes, doc_sizes = Counter(), {}
    for doc_id, text, source in fetch_sql_rows(
        folder, "SELECT doc_id, text, source FROM documents"
    ):
        doc_sizes[doc_id] = len(split_words(text))
        source_sizes[source] += doc_sizes[doc_id]
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = redistribute_excess(
        source_sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)},
    )

    rows_by_source = defaultdict(list)
    for row in queries.source_mix(spark, folder).collect():
        assert (row.size, row.source_size) == (
            doc_sizes.pop(row.doc_id),
            source_sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        rate = row.target / row.source_size if row.size else 0
        assert (
            math.floor(rate) * row.size
            <= row.taken
            <= min(math.ceil(rate), 3) * row.size
        )
        rows_by_source[row.source].append(row)
    assert not doc_sizes
    for source, rows in rows_by_source.items():
        deviation = abs(sum(row.taken for row in rows) - targets[source])
        assert deviation <= max(row.size for row in rows) / 2 + 1e-6


def test_deep_tree_sampling_is_unbiased_by_document_length(spark):
    rng = random.Random(0)
    docs = frame(
        spark, [(i, "w " * rng.choice([1, 20]), None, "only") for i in range(12_000)]
    )
    plan_df = plan_mix(docs, cyclic_weights([1]), share=1.3).select(
        "doc_id", "size", "copies"
    )
    rows = rows_of(plan_df)
    assert abs(sum(size * (copies - 1.3) for _, size, copies in rows)) <= 10
    for doc_size in (1, 20):
        copies = [copies for _, size, copies in rows if size == doc_size]
        assert sum(copies) / len(copies) == pytest.approx(1.3, abs=0.02)
    repartitioned_plan_df = plan_mix(
        docs.repartition(5), cyclic_weights([1]), share=1.3
    )
    assert_rows_equal(repartitioned_plan_df.select(plan_df.columns), rows)


def test_mix_sources_applies_named_weights(spark):
    rows = [
        (i, "two words", "en", source, 9)
        for i, source in enumerate(["a", None, "b", "b", "b"])
    ]
    mixed_df = mix_sources(frame(spark, rows), named_weights({"a": 9, None: 1}))
    assert_rows_equal(mixed_df, [rows[0]] * 3 + [rows[1]] * 2)


def test_single_source_samples_edge_case_rows_with_words_once(unruly):
    assert_rows_equal(
        mix_sources(unruly, cyclic_weights([1])),
        [r for r in rows_of(unruly) if split_words(r[1])],
    )


def test_plans_mix_from_precomputed_sizes_without_text(spark):
    rows = [(1, "a", 10), (1, "a", None), (2, "a", 0), (3, "b", 30), (4, "c", None)]
    sizes_df = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan_df = plan_mix_from_sizes(sizes_df, named_weights({"a": 1, "b": 1}), share=1.5)
    assert_rows_equal(
        plan_df.select("doc_id", "size", "source_size", "copies"),
        [
            (1, 10, 10, 3),
            (1, None, 10, 0),
            (2, 0, 10, 0),
            (3, 30, 30, 1),
            (4, None, 0, 0),
        ],
    )


def test_mixture_copy_counts_match_plan(spark, small_dir):
    docs = read_documents(spark, small_dir)
    weight_fn = cyclic_weights([5, 2, 1])
    plan_df = plan_mix(docs, weight_fn).where("copies > 0").select("doc_id", "copies")
    assert_rows_equal(mix_sources(docs, weight_fn).groupBy("doc_id").count(), plan_df)
