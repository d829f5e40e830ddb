"""Tests for the toxicity classifier on unseen rows. The toxic terms are synthetic."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from roadledger.llm import ftrl, queries, toxicity
from roadledger.llm.corpus import LABELS_SCHEMA, read_labels
from tests.compare import assert_rows_equal, rows_of
from tests.llm.samples import VOCABULARY, frame, prose


@pytest.fixture(scope="module")
def model(spark):
    """Train a classifier on data with one toxic unigram and one toxic, ordered skip-gram."""
    rng = random.Random(0)
    suffixes = [
        ("blarg", 1),
        ("snorf {} you", 1),
        ("you {} snorf", 0),
        ("snorf", 0),
        ("you", 0),
        ("", 0),
    ]
    rows = [(i, *suffixes[i % 6]) for i in range(900)]
    docs = [
        (i, f"{prose(rng, 40)} {suffix.format(rng.choice(VOCABULARY))}")
        for i, suffix, _ in rows
    ]
    labels = frame(spark, [(i, None, toxic) for i, _, toxic in rows], LABELS_SCHEMA)
    return toxicity.train_classifier(frame(spark, docs), labels, shard_bytes=100_000)


def test_detects_unigrams_and_skip_grams_at_any_position(spark, model):
    filler = prose(random.Random(5), 300)
    expected = {
        f"{filler} BLARG!": 1,
        f"snorf unseen you {filler}": 1,
        f"you unseen snorf {filler}": 0,
        filler: 0,
    }
    scored = toxicity.score_documents(frame(spark, enumerate(expected)), model)
    assert_rows_equal(scored.select("text", "predicted"), expected.items())


def test_model_is_sparse(model):
    assert len(model.weights) < 100


def test_held_out_precision_and_recall(spark, large_dir):
    scored = queries.toxicity_scores(spark, large_dir).where("held_out")
    pairs = rows_of(
        scored.join(read_labels(spark, large_dir), "doc_id").select(
            "toxic", "predicted"
        )
    )
    true_positives = pairs.count((1, 1))
    assert true_positives >= 0.8 * (true_positives + pairs.count((1, 0)))
    assert true_positives >= 0.95 * (true_positives + pairs.count((0, 1)))


@pytest.mark.parametrize("n_toxic", [200, 1500])
def test_downsampling_preserves_class_prior(spark, n_toxic):
    """With empty texts and a low learning rate, the score converges to the toxic class prior."""
    docs = frame(spark, [(i, "") for i in range(2000)])
    labels = frame(
        spark, [(i, None, int(i < n_toxic)) for i in range(2000)], LABELS_SCHEMA
    )
    classifier = toxicity.train_classifier(
        docs, labels, ftrl.Hyperparameters(alpha=1), max_per_label=200
    )
    assert classifier.probabilities(pa.array(["unseen"]))[0] == pytest.approx(
        n_toxic / 2000, abs=0.04
    )


def test_scores_default_to_half_without_labels(spark, unruly):
    classifier = toxicity.train_classifier(unruly, frame(spark, [], LABELS_SCHEMA))
    scored = toxicity.score_documents(unruly, classifier)
    assert set(rows_of(scored.select("score", "predicted"))) == {(0.5, 0)}
    assert_rows_equal(toxicity.drop_toxic(unruly, classifier), unruly)


def test_handles_edge_case_rows_and_labels(spark, unruly, unruly_rows):
    labels = [(doc_id, None, i % 2) for i, (doc_id, _) in enumerate(unruly_rows)] + [
        (3, 1, None)
    ]
    classifier = toxicity.train_classifier(unruly, frame(spark, labels, LABELS_SCHEMA))
    scores = rows_of(
        toxicity.score_documents(unruly, classifier).select("score", "predicted")
    )
    assert len(scores) == len(unruly_rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7) for score, predicted in scores
    )


def test_exceeding_max_weights_raises_instead_of_truncating(spark):
    docs = frame(spark, [(i, ["kind words", "blarg you"][i % 2]) for i in range(40)])
    labels = frame(spark, [(i, None, i % 2) for i in range(40)], LABELS_SCHEMA)
    with pytest.raises(ValueError, match="over 2 weights"):
        toxicity.train_classifier(docs, labels, max_weights=2)


def reference_features(text):
    words = text.lower().replace(".", "").split()
    value_by_offsets = {(0,): 1.0, (0, 1): 0.5, (0, 2): 0.35, (0, 1, 2): 0.35}
    return {
        (offsets, *(words[start + offset] for offset in offsets)): value
        for offsets, value in value_by_offsets.items()
        for start in range(len(words) - offsets[-1])
    }


def test_scores_match_scalar_reference_of_published_ftrl_update():
    rng = random.Random(1)
    params = ftrl.Hyperparameters(epochs=3)
    labels = [i % 3 == 0 for i in range(90)]
    texts = [
        prose(rng, 12) + [" thank you all", " blarg you all"][toxic] for toxic in labels
    ]
    doc_freq = Counter(
        feature for text in texts for feature in reference_features(text)
    )
    z, n, intercept, squared_error_sum, shuffle_rng = (
        Counter(),
        Counter(),
        0,
        0,
        np.random.default_rng(0),
    )

    def compute_weight(feature, l1):
        denominator = (params.beta + math.sqrt(n[feature])) / params.alpha + params.l2
        return (
            (math.copysign(l1, z[feature]) - z[feature]) / denominator
            if abs(z[feature]) > l1
            else 0
        )

    def predict_proba(features, l1):
        return 1 / (
            1
            + math.exp(
                -intercept - sum(compute_weight(f, l1) * x for f, x in features.items())
            )
        )

    for l1 in (params.l1 * epoch for epoch in (1, 2, 3)):
        for i in shuffle_rng.permutation(len(texts)):
            features = {
                f: x
                for f, x in reference_features(texts[i]).items()
                if doc_freq[f] >= 2
            }
            error = predict_proba(features, l1) - labels[i]
            for feature, gradient in ((f, error * x) for f, x in features.items()):
                sqrt_n_delta = math.sqrt(n[feature] + gradient**2) - math.sqrt(
                    n[feature]
                )
                z[feature] += gradient - sqrt_n_delta / params.alpha * compute_weight(
                    feature, l1
                )
                n[feature] += gradient**2
            squared_error_sum += error**2
            intercept -= (
                params.alpha * error / (params.beta + math.sqrt(squared_error_sum))
            )

    classifier = ftrl.fit(pa.array(texts), np.array(labels), params)
    eval_texts = [*texts, "Blarg.", ""]
    expected = [predict_proba(reference_features(text), l1) for text in eval_texts]
    assert classifier.probabilities(pa.array(eval_texts)) == pytest.approx(expected)
