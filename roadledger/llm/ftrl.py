"""Logistic regression trained with FTRL-Proximal on hashed word n-grams and skip-grams.

Per-coordinate learning rates let weights adapt quickly for rare words and stabilize for common
ones. L1 regularization keeps a weight at exactly zero until there is strong evidence for it, giving
a sparse model (McMahan et al., "Ad click prediction: a view from the trenches", KDD 2013).
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from roadledger.llm.chunks import CHUNK_BYTES, iter_chunks
from roadledger.llm.words import Words, window_hashes

# Maps each feature type's word offsets to its value when present in a text. Multi-word features
# are down-weighted because they far outnumber unigrams and are mostly redundant with them.
_NGRAM_WEIGHTS = {(0,): 1.0, (0, 1): 0.5, (0, 2): 0.35, (0, 1, 2): 0.35}
_FEATURE_VALUES = np.array(list(_NGRAM_WEIGHTS.values()))

# A feature ID is a 2-bit feature type followed by the hash.
_HASH_BITS = 36
_FEATURE_BITS = _HASH_BITS + 2
INTERCEPT = -1

_PUNCTUATION = string.punctuation + "“”‘’«»„…¡¿–—"


@dataclass(frozen=True)
class Hyperparameters:
    """FTRL settings. A coordinate's learning rate is `alpha / (beta + sqrt(sum(gradient**2)))`.

    Attributes:
        l1: L1 penalty per epoch.
        min_examples: Minimum number of examples a feature must appear in to be included.
    """

    alpha: float = 32.0
    beta: float = 16.0
    l1: float = 0.35
    l2: float = 0.01
    epochs: int = 12
    min_examples: int = 2


@dataclass(frozen=True)
class SparseModel:
    """A linear model stored as unique feature IDs and their nonzero weights."""

    features: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        text_indices, features = _extract_features(texts)
        feature_indices = pd.Index(self.features).get_indexer(features)
        has_weight = feature_indices >= 0
        text_indices, feature_indices = _deduplicate_features(
            text_indices[has_weight], feature_indices[has_weight]
        )
        terms = (
            self.weights[feature_indices]
            * _FEATURE_VALUES[self.features[feature_indices] >> _HASH_BITS]
        )
        intercept = self.weights[self.features == INTERCEPT].sum()
        return 0.5 + 0.5 * np.tanh(
            (intercept + np.bincount(text_indices, terms, len(texts))) / 2
        )


def fit(texts: pa.Array, labels: np.ndarray, params: Hyperparameters) -> SparseModel:
    """Fit a model one example at a time, shuffling the examples each epoch."""
    features, examples = _build_examples(texts, params.min_examples)
    values = _FEATURE_VALUES[features >> _HASH_BITS]
    z = np.zeros(len(features))
    grad_norms = np.zeros(len(features))
    intercept, intercept_grad_sq_sum = 0.0, 0.0
    alpha = params.alpha
    beta = params.beta
    l2 = params.l2

    def compute_weights(
        z_values: np.ndarray, norms: np.ndarray, l1: float
    ) -> np.ndarray:
        return (z_values.clip(-l1, l1) - z_values) / ((beta + norms) / alpha + l2)

    rng = np.random.default_rng(0)
    for epoch in range(1, params.epochs + 1):
        for example_idx in rng.permutation(len(examples)):
            active = examples[example_idx]
            active_z = z[active]
            active_norms = grad_norms[active]
            active_values = values[active]
            weights = compute_weights(active_z, active_norms, params.l1 * epoch)
            error = (
                0.5
                + 0.5 * math.tanh((intercept + weights @ active_values) / 2)
                - labels[example_idx]
            )
            gradient = error * active_values
            grad_norms[active] = new_norms = np.sqrt(
                active_norms * active_norms + gradient * gradient
            )
            z[active] = (
                active_z + gradient - (new_norms - active_norms) / alpha * weights
            )
            intercept_grad_sq_sum += error * error
            intercept -= alpha * error / (beta + math.sqrt(intercept_grad_sq_sum))

    weights = compute_weights(z, grad_norms, params.l1 * params.epochs)
    nonzero = weights != 0
    return SparseModel(
        np.append(features[nonzero], INTERCEPT), np.append(weights[nonzero], intercept)
    )


def _build_examples(
    texts: pa.Array, min_examples: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the features in at least `min_examples` texts, and each text's indices into them."""
    examples = []
    for chunk in iter_chunks(texts, CHUNK_BYTES // 2):
        text_indices, features = _deduplicate_features(*_extract_features(chunk))
        examples += np.split(
            features, np.searchsorted(text_indices, np.arange(1, len(chunk)))
        )
    vocabulary = pd.Index(_frequent(np.concatenate(examples), min_examples))
    for i, features in enumerate(examples):
        feature_indices = vocabulary.get_indexer(features)
        examples[i] = feature_indices[feature_indices >= 0]
    return vocabulary.to_numpy(), examples


def _frequent(values: np.ndarray, min_count: int) -> np.ndarray:
    """Return the distinct values that occur at least `min_count` times. Sorts `values` in place."""
    values.sort()
    shifted = values[min_count - 1 :]
    is_last = np.append(shifted[:-1] != shifted[1:], True)[: len(shifted)]
    return shifted[is_last & (shifted == values[: len(shifted)])]


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return aligned text indices and feature IDs, ignoring case and punctuation around words."""
    words = Words.of(texts)
    words = words.respelt(pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION))
    hashes = words.hashes()
    text_indices = []
    features = []
    for feature_type, offsets in enumerate(_NGRAM_WEIGHTS):
        ngram_hashes, starts = window_hashes(hashes, words.owners, offsets)
        text_indices.append(words.owners[starts])
        features.append(
            (ngram_hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
            | feature_type << _HASH_BITS
        )
    return np.concatenate(text_indices), np.concatenate(features)


def _deduplicate_features(
    text_indices: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_indices << _FEATURE_BITS | features)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> _FEATURE_BITS, pairs & ((1 << _FEATURE_BITS) - 1)
