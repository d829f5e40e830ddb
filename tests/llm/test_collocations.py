"""Test count transducers and collocations against naive n-gram counts on synthetic texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from roadledger.llm import collocations, phrase_counts, queries
from roadledger.llm.automata import MAX_SHARD_WORDS, Level, Transducer
from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.llm.samples import frame, edge_case_texts, with_conflicting_columns

WORDS = ["a", "A", "ab", "a\x00", "\x01", "b", "É", "é", "😀", "x" * 70]


def count_ngrams(rows, longest=5):
    """Count word n-grams per language. The empty tuple holds the total word count."""
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        lang_counts = counts["und" if lang is None else lang]
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            lang_counts[()] += len(words)
            for size in range(1, longest + 1):
                lang_counts.update(zip(*(words[start:] for start in range(size))))
    return counts


def ranked(rows, min_count, percent=100, top=2000):
    for lang, counts in count_ngrams(rows).items():
        candidates = {
            phrase: n
            for phrase, n in counts.items()
            if len(phrase) > 1 and n >= min_count
        }
        subsumed = {
            phrase[start:end]
            for phrase, n in candidates.items()
            for start in range(len(phrase))
            for end in range(start + 2, len(phrase) + 1)
            if end - start < len(phrase)
            and 100 * n >= percent * counts[phrase[start:end]]
        }
        scored_rows = []
        for words in candidates.keys() - subsumed:
            split_counts = [
                (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            scores = [
                1000 * counts[words] * counts[()] // (left * right)
                for left, right in split_counts
            ]
            min_idx = scores.index(min(scores))
            scored_rows.append(
                (
                    " ".join(words),
                    counts[words],
                    *split_counts[min_idx],
                    counts[()],
                    min(scores),
                )
            )
        scored_rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored_rows[:top], start=1)
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    separators = [" "] * 12 + ["\t", "  ", ". ", ",", " ;:!? ", "\r\n", "\v\f"]

    def generate_text():
        words = rng.choices([*WORDS, "new york stock exchange", "new york"], k=40)
        return "".join(word + rng.choice(separators) for word in words)

    texts = [generate_text() for _ in range(150)] + edge_case_texts()[:-1] * 2
    return [
        (i % 9 or None, text, [None, "und", "e n", "", "é"][i % 5])
        for i, text in enumerate(texts)
    ]


def shard_of(seed):
    """Return a transducer built from random text segments, along with its expected counts."""
    rng, words, remaining_lengths, tag_ids, counts = (
        random.Random(seed),
        [],
        [],
        [],
        Counter(),
    )
    for _ in range(60):
        tag = rng.randrange(2)
        segment = [
            f"{word} ".encode() for word in rng.choices(WORDS, k=rng.randint(1, 6))
        ]
        for start in range(len(segment)):
            ends = range(start, min(start + 3, len(segment)) + 1)
            counts.update(b"".join([b"%d " % tag, *segment[start:end]]) for end in ends)
        words += segment
        remaining_lengths += range(len(segment), 0, -1)
        tag_ids += [tag] * len(segment)
    labels, tags = (
        pa.array(values, pa.large_binary()) for values in (words, [b"0 ", b"1 "])
    )
    return (
        Transducer.of_shard(
            labels, np.array(remaining_lengths), tags, np.array(tag_ids), 3
        ),
        counts,
    )


def transducer_to_dict(transducer):
    paths = transducer.paths()
    return {
        key: n
        for keys, weights in paths
        for key, n in zip(keys.to_pylist(), weights.tolist())
    }


@pytest.mark.parametrize("min_weight", [1, 4])
def test_split_and_union_preserve_counts_for_arbitrary_range_boundaries(min_weight):
    shards, shard_counts = zip(*map(shard_of, range(4)))
    totals = sum(shard_counts, Counter())
    rng = random.Random(0)
    keys = rng.sample(sorted(totals), 40)
    boundaries = sorted(
        {*keys[:20], *(key[: rng.randint(1, 9)] for key in keys), b"\xff"}
    )
    splits_by_range = defaultdict(list)
    for range_id, split in (
        entry for shard in shards for entry in shard.split(boundaries)
    ):
        splits_by_range[range_id].append(Transducer.unpack(*split.pack()))

    lookup_keys = [*totals, b"", b"2 ", b"0 unknown ", b"0 a a a a a "]
    for range_id, (low, high) in enumerate(zip([b"", *boundaries], boundaries)):
        expected = {
            key: n for key, n in totals.items() if low <= key < high and n >= min_weight
        }
        merged = Transducer.unpack(
            *Transducer.union(splits_by_range[range_id], min_weight).pack()
        )
        assert transducer_to_dict(merged) == expected
        assert merged.compose(pa.array(lookup_keys)).tolist() == [
            expected.get(key, 0) for key in lookup_keys
        ]


@pytest.mark.parametrize("weight", [127, 128, 2**15, 2**31, 2**61 + 1])
def test_weights_round_trip_and_sum_without_overflow(weight):
    level = Level(
        np.array([1]), pa.array([b"a "], pa.large_binary()), np.array([weight])
    )
    deserialized = Transducer.unpack(*Transducer([level]).pack())
    assert transducer_to_dict(Transducer.union([deserialized] * 3)) == {
        b"a ": 3 * weight
    }


@pytest.mark.usefixtures("tiny_slices")
def test_counts_match_reference_across_multiple_shuffles(spark, rows, monkeypatch):
    monkeypatch.setattr(phrase_counts, "_PIECES_PER_SHARD", 4)
    docs_df = with_conflicting_columns(frame(spark, rows))
    counts = phrase_counts.count_phrases(
        docs_df, max_words=5, min_count=2, range_words=200
    )
    expected = [
        (lang, " ".join(words), len(words), n)
        for lang, lang_counts in count_ngrams(rows).items()
        for words, n in lang_counts.items()
        if n >= 2
    ]
    assert len(counts.cuts.value) > 4 * 4
    assert_rows_equal(counts.phrases(), expected)
    top_df = collocations.get_top_collocations(
        collocations.score_phrases(counts, absorbing_percent=60), 50
    )
    assert_rows_equal(top_df, ranked(rows, 2, percent=60, top=50))

    new_york_count = count_ngrams(rows)["é"]["new", "york"]
    lookup_rows = [
        ("é", "new york", new_york_count),
        ("é", "old york", 0),
        ("é", None, 0),
        (None, "a", 0),
    ]
    lookup_df = frame(spark, lookup_rows, "lang string, key string").withColumn(
        "occurrences", lit("")
    )
    assert_rows_equal(counts.look_up(lookup_df, "key"), lookup_rows)


def test_handles_edge_case_rows(spark, rows):
    collocations_df = collocations.mine_collocations(
        with_conflicting_columns(frame(spark, rows)), min_count=4
    )
    expected = list(ranked(rows, 4))
    phrases = {row[2] for row in expected}
    assert {
        "new york",
        "new york stock exchange",
    } <= phrases and "york stock" not in phrases
    assert_rows_equal(
        collocations.get_top_collocations(collocations_df, 2000), expected
    )


def test_counts_phrases_across_shard_boundaries(spark):
    num_pairs = MAX_SHARD_WORDS // 2 + 50
    counts = phrase_counts.count_phrases(
        frame(spark, [(1, "a b " * num_pairs, "x")]), 3, 1
    )
    trigrams_df = counts.phrases().where("n_words = 3").select("phrase", "occurrences")
    assert_rows_equal(trigrams_df, [("a b a", num_pairs - 1), ("b a b", num_pairs - 1)])


def test_scores_are_exact_beyond_64_bits(spark):
    total = 10**14 + 7
    left = 3 * 10**12 + 1
    right = 7 * 10**11 + 3
    joint = 5 * 10**11 + 9
    arcs = [
        ([1], [b"78 "], [total]),
        ([2], [b"a ", b"b "], [left, right]),
        ([1, 0], [b"b "], [joint]),
    ]
    levels = [
        Level(np.array(fanout), pa.array(labels, pa.large_binary()), np.array(weights))
        for fanout, labels, weights in arcs
    ]
    serialized_rows = [(0, *Transducer(levels).pack())]
    transducers_df = frame(
        spark, serialized_rows, "range long, labels binary, numbers binary"
    )
    empty_boundaries = phrase_counts.count_phrases(frame(spark, []), 2, 1).cuts
    scored_df = collocations.score_phrases(
        phrase_counts.PhraseCounts(empty_boundaries, transducers_df)
    )
    assert_rows_equal(
        scored_df,
        [
            (
                "x",
                "a b",
                joint,
                left,
                right,
                total,
                1000 * joint * total // (left * right),
            )
        ],
    )


def test_top_collocations_match_reference_on_sample_documents(spark, medium_dir):
    expected = list(
        ranked(
            fetch_sql_rows(medium_dir, "SELECT doc_id, text, lang FROM documents"), 100
        )
    )
    result_df = queries.top_collocations(spark, medium_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "string",
        "bigint",
        "string",
        *["bigint"] * 5,
    ]
    assert expected
    assert_rows_equal(result_df, expected)
