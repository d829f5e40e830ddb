"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from roadledger.llm import jaccard, queries
from roadledger.llm.jaccard import SimilarityConfig
from tests.compare import (
    assert_rows_equal,
    merge_overlapping_sets,
    rows_of,
    fetch_sql_rows,
)
from tests.llm.samples import VOCABULARY, frame, split_words


def brute_force_similar_pairs(rows, config):
    """Return each row's shingle set and the row index pairs that meet the Jaccard threshold."""
    shingle_size = config.shingle_words
    threshold = Fraction(str(config.threshold))
    shingle_sets = []
    for _, text in rows:
        words = split_words(text, lower=True)
        shingle_sets.append(
            {
                " ".join(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size, 0) + 1)
                if words
            }
        )
    pairs = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if not a.isdisjoint(b) and len(a & b) >= threshold * len(a | b)
    ]
    return shingle_sets, pairs


def expected_components(rows, config):
    shingle_sets, pairs = brute_force_similar_pairs(rows, config)
    component_ids = {
        i: min(rows[j][0] for j in component)
        for component in merge_overlapping_sets(pairs)
        for i in component
    }
    return [
        (row[0], len(shingle_sets[i]), component_ids.get(i, row[0]))
        for i, row in enumerate(rows)
    ]


def families(seed):
    """Generate near-duplicates by repeatedly editing texts, so many pairs lie near any threshold."""
    rng = random.Random(seed)
    shared_passage = rng.choices(VOCABULARY, k=50)
    texts = [
        rng.choices(VOCABULARY, k=n) + shared_passage * (n % 2)
        for n in (3, 9, 30, 61, 120, 201)
    ]
    while len(texts) < 350:
        words = list(rng.choice(texts[: rng.choice([6, len(texts)])]))
        for _ in range(rng.randrange(4)):
            start = rng.randrange(len(words))
            words[start : start + rng.randrange(3)] = rng.choices(
                VOCABULARY[:3], k=rng.randrange(3)
            )
        texts.append(words)
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(4, 0.85, block_shingles=1500),
        SimilarityConfig(5, 0.8),
        SimilarityConfig(9, 0.7, 1, 900),
    ],
)
def test_near_duplicate_components_match_brute_force(spark, similarity):
    rows = families(similarity.shingle_words)
    components_df = jaccard.find_components(frame(spark, rows), similarity)
    assert_rows_equal(components_df, expected_components(rows, similarity))


def test_finds_each_similar_pair_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "MAX_BROADCAST_IDS", 0)
    rows = [*families(0), (900, None)]
    config = SimilarityConfig(4, 0.85, block_shingles=2000)
    members, edges = map(
        rows_of, jaccard.find_similar_pairs(frame(spark, rows), config)
    )
    doc_pairs = [
        (rows[i][0], rows[j][0]) for i, j in brute_force_similar_pairs(rows, config)[1]
    ]
    set_ids = {doc_id: set_id for doc_id, _, set_id, _ in members}
    expected_edges = {
        tuple(sorted((set_ids[a], set_ids[b])))
        for a, b in doc_pairs
        if set_ids[a] != set_ids[b]
    }
    assert sorted(edges) == sorted(expected_edges)
    degrees = Counter(doc_id for pair in doc_pairs for doc_id in pair)
    assert_rows_equal(
        [(row[0], row[3]) for row in members], [(i, degrees[i]) for i, _ in rows]
    )


def test_similarity_threshold_is_inclusive(spark):
    spans = {1: slice(23), 2: slice(20), 3: slice(100, 122), 4: slice(100, 119)}
    docs_df = frame(
        spark, [(doc_id, " ".join(VOCABULARY[span])) for doc_id, span in spans.items()]
    )
    components_df = jaccard.find_components(docs_df, SimilarityConfig(4, 0.85))
    assert_rows_equal(components_df, [(1, 20, 1), (2, 17, 1), (3, 19, 3), (4, 16, 4)])


def test_duplicate_groups_match_brute_force_on_sample_corpus(spark, medium_dir):
    rows = fetch_sql_rows(medium_dir, "SELECT doc_id, text FROM documents")
    assert_rows_equal(
        queries.duplicate_groups(spark, medium_dir),
        expected_components(rows, SimilarityConfig(4, 0.85)),
    )


def test_handles_edge_case_rows(unruly, unruly_rows):
    assert_rows_equal(
        jaccard.find_components(unruly),
        expected_components(unruly_rows, SimilarityConfig()),
    )
    deduplicated_df = jaccard.drop_near_duplicates(unruly)
    assert deduplicated_df.columns == unruly.columns
    expected = {row for row in unruly_rows if row[0] not in (4, 12, 13)}
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)
