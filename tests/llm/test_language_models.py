"""Tests for the context-mixing language model and its unigram baseline."""

import base64
import math
import random
import tracemalloc
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
import pytest

from roadledger.llm import bit_model, byte_events, context_mixing, unigram
from tests.compare import assert_rows_equal, rows_of
from tests.llm.samples import VOCABULARY, frame, edge_case_texts, prose, split_words


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(0)
    return frame(spark, [(i, prose(rng, 400)) for i in range(300)])


@pytest.fixture(scope="module")
def model(training):
    return context_mixing.train_model(training.coalesce(3))


def score_in_bits(model, *texts):
    docs = frame(model.blocks.sparkSession, enumerate(texts))
    scores = dict(
        rows_of(context_mixing.score_documents(docs, model).select("doc_id", "score"))
    )
    return np.array([scores[i] for i in range(len(texts))]) / -math.log10(2)


def bytes_with_contexts(text):
    """Yield each byte to predict with the four preceding bytes and the current segment prefix."""
    history, segment = b"\xff\xfe\xfe\xfe", b""
    for byte in (
        b"".join(word.encode() + b" " for word in split_words(text, lower=True))
        + b"\xff"
    ):
        yield byte, history, segment
        history = history[1:] + bytes([byte])
        segment = segment + bytes([byte])
        segment = b"" if byte == 0x20 or len(segment) == 64 else segment


def last_word_of(history):
    return history.replace(b"\xfe", b" ").rpartition(b" ")[2]


def reference_events(text):
    """Build a text's byte events in order, as a non-vectorized reference."""
    events = []
    hash_table = byte_events._POSITIONAL_BYTE_HASHES.tolist()
    for byte, history, segment in bytes_with_contexts(text):
        word_key = (
            sum(hash_table[pos << 8 | value] for pos, value in enumerate(segment))
            % 2**64
            >> 25
        )
        if len(segment) < 4:
            word_key = len(last_word_of(history)) << 32 | int.from_bytes(
                last_word_of(history), "little"
            )
        events.append((byte << 56 | int.from_bytes(history, "little") << 24, word_key))
    return np.array(events, np.uint64).T.copy()


def bits_with_contexts(text):
    """Yield each bit with its prefix, the word depth and five contexts.

    The prefix is a leading 1 followed by the preceding bits of the same byte.
    """
    for byte, history, segment in bytes_with_contexts(text):
        word = (segment,) if len(segment) >= 4 else last_word_of(history)
        for pos in range(8):
            prefix = (byte | 256) >> (8 - pos)
            contexts = [
                *((n, history[-n:], prefix) for n in (1, 2, 3, 4)),
                (0, word, prefix),
            ]
            yield byte >> (7 - pos) & 1, prefix, len(last_word_of(history)), contexts


def reference_bits(text, bit_counts, mixer):
    total = 0
    for bit, prefix, depth, contexts in bits_with_contexts(text):
        pairs = [
            (bit_counts[context, 0], bit_counts[context, 1]) for context in contexts
        ]
        odds = [(ones + 0.1) / (zeros + 0.1) for zeros, ones in pairs]
        logits = [round(128 * math.log(ratio)) / 128 for ratio in odds]
        order4_bucket, word_bucket = (
            min(math.ceil(math.log(sum(pair) + 1)), 7) for pair in pairs[3:]
        )
        mixed_logit = float(
            mixer.weights[:, 64 * depth + 8 * order4_bucket + word_bucket] @ logits
        )
        mixed_logit += float(
            mixer.corrections[24 * prefix + int(min(max(mixed_logit + 12, 0), 23))]
        )
        total += math.log2(1 + math.exp(-mixed_logit if bit else mixed_logit))
    return total


def measure_peak_memory_mb(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] >> 20
    finally:
        tracemalloc.stop()


def to_in_memory_model(model):
    counts = [model.short, context_mixing._load_counts(model.blocks.toArrow())]
    return bit_model.BitModel(bit_model.Counts.total(counts), model.mixer)


def test_held_out_text_cost_is_slightly_above_entropy(model):
    bits = score_in_bits(model, prose(random.Random(99), 4000))[0]
    assert 1 < bits / (4000 * math.log2(len(VOCABULARY))) < 1.2


def test_out_of_distribution_text_costs_more_bits(model):
    text = prose(random.Random(99), 200)
    original_bits, reversed_bits = score_in_bits(model, text, text[::-1])
    assert reversed_bits > 2 * original_bits


def test_next_byte_probabilities_sum_to_one(model):
    local_model = to_in_memory_model(model)
    for event, word_key in reference_events("kalomi nesu zzz").T:
        all_bytes = event & np.uint64(2**56 - 1) | np.arange(
            256, dtype=np.uint64
        ) << np.uint64(56)
        costs = local_model.costs(np.stack([all_bytes, np.full(256, word_key)]))
        assert (0.5**costs).sum() == pytest.approx(1, abs=1e-4)


def test_text_cost_is_sum_of_byte_costs_regardless_of_adjacent_rows(model):
    text = "kalomi kalomi  NESUTA\nkalomi"
    events = reference_events(text)
    assert bytes(events[0].view(np.uint8)[7::8]) == b"kalomi kalomi nesuta kalomi \xff"
    local_model = to_in_memory_model(model)
    expected = sum(
        local_model.costs(events[:, i : i + 1])[0] for i in range(events.shape[1])
    )
    assert score_in_bits(model, "before", text, "", text)[[1, 3]] == pytest.approx(
        [expected] * 2
    )


def test_scores_match_reference_implementation(spark, monkeypatch):
    monkeypatch.setattr(context_mixing, "_BLOCK_ENTRIES", 2000)
    rng = random.Random(3)
    training_texts = [prose(rng, 60) for _ in range(5)] + ["ž" * 100, None]
    bits = (entry for text in training_texts for entry in bits_with_contexts(text))
    bit_counts = Counter(
        (context, bit) for bit, *_, contexts in bits for context in contexts
    )
    trained = context_mixing.train_model(
        frame(spark, enumerate(training_texts)).coalesce(1)
    )
    texts = [prose(rng, 100), "Ž" + "ž" * 70, "", rng.randbytes(6000).hex()]
    expected = [reference_bits(text, bit_counts, trained.mixer) for text in texts]
    assert trained.n_blocks > 1 and score_in_bits(trained, *texts) == pytest.approx(
        expected, rel=1e-4
    )


@pytest.mark.parametrize("size", [65, 67, 1000, 1 << 20])
def test_events_match_reference_for_any_window_size(size):
    texts = [(text or "")[:700] for text in edge_case_texts()]
    actual = Counter()
    text_offset = 0
    for window in byte_events.iter_windows(pa.array(texts), repeat(size)):
        events = window.events()
        text_indices, event_indices = window.occurrences(np.ones(events.shape[1], bool))
        (lengths,) = window.sums(np.ones(events.shape[1]))
        assert (
            lengths.tolist()
            == np.bincount(text_indices, minlength=len(lengths)).tolist()
        )
        actual.update(
            zip(
                (text_offset + text_indices).tolist(),
                *events[:, event_indices].tolist(),
            )
        )
        text_offset += len(lengths) - 1
    expected = (
        (i, *event)
        for i, text in enumerate(texts)
        for event in reference_events(text).T.tolist()
    )
    assert actual == Counter(expected)


def test_cost_is_additive_across_windows(model):
    part = prose(random.Random(4), 150) + " "
    once, twice, multi_window, with_suffix = score_in_bits(
        model, part, part * 2, part * 5000, part + "!"
    )
    assert (
        multi_window == pytest.approx(once + 4999 * (twice - once))
        and once < with_suffix < twice
    )


def test_training_on_50_mb_text_uses_bounded_memory():
    part = " ".join(VOCABULARY) + " "
    copies = 50_000_000 // len(part)
    texts = pa.array([part * copies])
    runs, peak_mb = measure_peak_memory_mb(
        lambda: list(bit_model.OnlineLearner().read([texts]))
    )
    assert sum(run.occurrences.sum() for run in runs) == 5 * (len(part) * copies + 1)
    assert peak_mb < 250


def test_learner_flushes_counts_in_bounded_runs_on_random_text(monkeypatch):
    def compute_counts(size, keep_runs):
        random_texts = (
            base64.b64encode(random.Random(seed).randbytes(7500))
            for seed in range(size // 10_000)
        )
        runs = bit_model.OnlineLearner().read(
            pa.array([text.decode()]) for text in random_texts
        )
        return bit_model.Counts.total(run for run in runs if keep_runs)

    expected = compute_counts(100_000, keep_runs=True)
    monkeypatch.setattr(bit_model, "_KEPT_KEYS", 50_000)
    actual = compute_counts(100_000, keep_runs=True)
    assert np.array_equal(actual.keys, expected.keys)
    assert np.array_equal(actual.occurrences, expected.occurrences)
    _, small_peak_mb = measure_peak_memory_mb(
        lambda: compute_counts(100_000, keep_runs=False)
    )
    _, large_peak_mb = measure_peak_memory_mb(
        lambda: compute_counts(500_000, keep_runs=False)
    )
    assert large_peak_mb <= small_peak_mb + 1


def test_deep_tree_aggregation_counts_every_partition(training, model, monkeypatch):
    monkeypatch.setattr(context_mixing, "_FAN_IN", 2)
    repartitioned_model = context_mixing.train_model(training.repartition(7))
    actual = to_in_memory_model(repartitioned_model).counts
    expected = to_in_memory_model(model).counts
    assert np.array_equal(actual.keys, expected.keys)
    assert np.array_equal(actual.occurrences, expected.occurrences)


def test_context_keys_do_not_collide(spark):
    # Generate enough words with a shared suffix to cause collisions under a narrow hash.
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abcdefghijklmnop", k=6)) + "ness" for _ in range(20_000)
    ]
    texts = [" ".join(words[start::10]) for start in range(10)]
    expected = Counter()
    for text in texts:
        history, word = "\xfe" * 4, ""
        for char in text + " \xff":
            expected.update(
                [*((n, history[-n:], char) for n in (1, 2, 3, 4)), (0, word, char)]
            )
            history, word = history[1:] + char, "" if char == " " else word + char
    counts = to_in_memory_model(
        context_mixing.train_model(frame(spark, enumerate(texts)))
    ).counts
    assert sorted(counts.occurrences.tolist()) == sorted(expected.values())


def test_unseen_contexts_have_zero_state(model):
    events = reference_events(str(7**3000))[:, 1:-1]
    assert (
        not to_in_memory_model(model)
        .counts.states(bit_model._index_context_keys(events)[0])
        .any()
    )


@pytest.mark.parametrize("max_frequent", [0, 300, 1 << 21])
def test_context_mixing_scores_are_independent_of_broadcast_size(
    spark, model, max_frequent
):
    texts = [
        None,
        "",
        "zzz",
        "zzz",
        *(prose(random.Random(seed), 200) for seed in range(4)),
    ]
    local_model = to_in_memory_model(model)
    expected = []
    for doc_id, text in enumerate(texts):
        costs = local_model.costs(reference_events(text or ""))
        expected.append(
            (doc_id, float(-costs.sum() * math.log10(2)), float(costs.mean()))
        )
    docs = frame(spark, enumerate(texts)).repartition(7)
    scored_df = context_mixing.score_documents(docs, model, max_frequent)
    assert_rows_equal(scored_df.select("doc_id", "score", "bits_per_byte"), expected)


def test_empty_model_scores_eight_bits_per_byte(spark, unruly, unruly_rows):
    empty_model = context_mixing.train_model(frame(spark, []))
    scored_df = context_mixing.score_documents(unruly, empty_model)
    assert [r[0] for r in rows_of(scored_df.select("bits_per_byte"))] == pytest.approx(
        [8] * len(unruly_rows)
    )


def test_edge_case_rows_get_finite_scores(unruly, unruly_rows):
    scored_df = context_mixing.score_documents(
        unruly, context_mixing.train_model(unruly)
    )
    scores = rows_of(scored_df.select("text", "score"))
    assert len(scores) == len(unruly_rows) and all(
        -math.inf < score < 0 for _, score in scores
    )
    assert len(set(scores)) == len({text for text, _ in scores})


@pytest.mark.parametrize("max_frequent", [1, 2000, 1 << 23])
def test_unigram_scores_are_independent_of_broadcast_size(
    unruly, unruly_rows, max_frequent
):
    tokenized = [
        (doc_id, [*split_words(text, lower=True), ""]) for doc_id, text in unruly_rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if doc_id in (3, 11, 14)
        for token in tokens
    )
    denominator = counts.total() + len(counts) + 1

    def score(tokens):
        return sum(math.log10((counts[token] + 1) / denominator) for token in tokens)

    expected = [
        (i, len(tokens), sum(t in counts for t in tokens), score(tokens))
        for i, tokens in tokenized
    ]
    trained = unigram.count_tokens(unruly.where("doc_id IN (3, 11, 14)"))
    scored_df = unigram.score_documents(unruly, trained, max_frequent)
    assert_rows_equal(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score"), expected
    )
