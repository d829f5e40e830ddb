"""Logistic context mixing, vectorized over byte arrays.

Each bit of a text is predicted from the counts of several contexts: the previous one to four bytes
and the current word prefix. Their logits are summed with weights selected by a gate, and an
adaptive probability map (APM) then refines the sum (Mahoney, "Adaptive weighing of context models
for lossless data compression").

Events (see `byte_events`) are highly repetitive, so they are deduplicated before training and
scoring.

A *key* identifies a byte in one context. From high to low bits, it packs a 16-bit context bucket
(or *family*), a 40-bit context, and the byte. Contexts of up to two bytes have low cardinality in
any corpus and go in bucket 0. All longer contexts of an event end in the same three bytes, and are
bucketed by the hash of that suffix so they can be stored together.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from roadledger.llm.byte_events import (
    CONTEXT_BYTES,
    WINDOW_BYTES,
    WORD_BITS,
    EventCounter,
    get_word_depths,
    get_context_buckets,
    iter_windows,
)

# One predictor per context length (1 to 4 bytes), plus one for the word prefix.
_PREDICTORS = CONTEXT_BYTES + 1

# Lookup tables indexed by (bit position, byte): the bit, and its preceding bits with a leading 1.
_PLACE, _BYTE = np.ogrid[:8, :256]
_BITS = _BYTE >> (7 - _PLACE) & 1
_PREFIXES = (_BYTE | 256) >> (8 - _PLACE)

_PRIOR_COUNT = np.float32(0.1)
_TRUST_LEVELS = 8
_WORD_DEPTHS = CONTEXT_BYTES + 1
_GATES = _WORD_DEPTHS * _TRUST_LEVELS * _TRUST_LEVELS
_MAP_STEPS = 24
_LOGIT_UNIT = np.float32(1 / 128)

_STEP_EVENTS = 2048
_MIXER_RATE = 0.03
_MAP_RATE = 0.03

# Grow batches slowly until this many bytes are counted, while the mixer is far from converged.
_WARM_UP_BYTES = 1 << 19

# Maximum number of keys a learner retains between batches.
_KEPT_KEYS = 1 << 21


@dataclass(frozen=True)
class Mixer:
    """Parameters that combine the predictors' logits into a single probability.

    Attributes:
        weights: Indexed by (predictor, gate). The gate encodes the position within the word and
            the confidence levels of the two longest contexts.
        corrections: The APM's additive logit corrections, indexed by the byte's bit prefix and the
            quantized mixed logit.
    """

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def filled(cls, weight: float, correction: float) -> Mixer:
        weights = np.full((_PREDICTORS, _GATES), weight, np.float32)
        return cls(weights, np.full(256 * _MAP_STEPS, correction, np.float32))

    @classmethod
    def from_vector(cls, vector: np.ndarray) -> Mixer:
        weights, corrections = np.split(
            vector.astype(np.float32), [_PREDICTORS * _GATES]
        )
        return cls(weights.reshape(-1, _GATES), corrections)

    def vector(self) -> np.ndarray:
        return np.concatenate(
            [self.weights.ravel(), self.corrections], dtype=np.float64
        )

    def mix(self, logits: np.ndarray, gates: np.ndarray) -> np.ndarray:
        return sum(
            weights.take(gates) * logit for weights, logit in zip(self.weights, logits)
        )


@dataclass(frozen=True)
class Counts:
    """Occurrence counts per key. Keys are sorted and unique."""

    keys: np.ndarray
    occurrences: np.ndarray

    @classmethod
    def total(cls, parts: Iterable[Counts]) -> Counts:
        """Sum counts by key, buffering parts until they outgrow the total to amortize merges."""
        pending = [cls(*np.empty((2, 0), np.uint64))]
        pending_size = 0
        for part in parts:
            pending.append(part)
            pending_size += len(part.keys)
            if pending_size > max(len(pending[0].keys), _KEPT_KEYS):
                pending, pending_size = [cls._merged(pending)], 0
        return cls._merged(pending)

    @classmethod
    def _merged(cls, parts: list[Counts]) -> Counts:
        keys = np.concatenate([part.keys for part in parts])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        occurrences = np.concatenate([part.occurrences for part in parts])[order]
        group_starts = np.flatnonzero(
            np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        )
        return cls(keys[group_starts], np.add.reduceat(occurrences, group_starts))

    @property
    def families(self) -> np.ndarray:
        return self.keys >> np.uint64(48)

    @cached_property
    def _running(self) -> np.ndarray:
        return np.append(np.uint64(0), np.cumsum(self.occurrences))

    def __getitem__(self, index: slice) -> Counts:
        return Counts(self.keys[index], self.occurrences[index])

    def states(self, keys: np.ndarray) -> np.ndarray:
        """Return encoded zero and one counts per (key, bit), given the context and bit prefix.

        Bytes sharing a prefix are contiguous, so each bit splits the previous bit's key range.
        """
        states = np.empty((len(keys), 8), np.int16)
        for step in _steps(len(keys)):
            query_keys = keys[step]
            prefixes = keys[step] & ~np.uint64(0xFF)
            start = self.keys.searchsorted(prefixes.min())
            end = self.keys.searchsorted(query_keys.max() | np.uint64(0xFF), "right")
            key_range = self.keys[start:end]
            cum_counts = self._running[start:]
            low = cum_counts[key_range.searchsorted(prefixes)]
            high = cum_counts[
                key_range.searchsorted(query_keys | np.uint64(0xFF), "right")
            ]
            for bit_index in range(8):
                bit_mask = np.uint64(0x80 >> bit_index)
                middle = cum_counts[key_range.searchsorted(prefixes | bit_mask)]
                states[step, bit_index] = _encode_states(middle - low, high - middle)
                key_bits = query_keys & bit_mask
                low = np.where(key_bits, middle, low)
                high = np.where(key_bits, high, middle)
                prefixes |= key_bits
        return states


class OnlineLearner:
    """Online trainer that fits the mixer on each batch before adding that batch to the counts.

    Memory use is bounded for any input. When the learner holds too many contexts, it flushes their
    counts and continues with the same mixer and empty counts.
    """

    def __init__(self) -> None:
        self.mixer = Mixer.filled(1 / _PREDICTORS, 0)
        self.bytes_seen = 0
        self._kept: list[Counts] = []
        self._bytes_kept = 0
        self._squared_gradients = Mixer.filled(1, 1)
        self._random = np.random.default_rng(0)

    def read(self, chunks: Iterable[pa.Array]) -> Iterator[Counts]:
        """Train on all texts, yielding sorted runs that sum to their total context counts."""
        batch = EventCounter()
        sizes = iter(lambda: min(self._batch_bytes, WINDOW_BYTES), None)
        for window in (
            window for texts in chunks for window in iter_windows(texts, sizes)
        ):
            batch.add(window)
            if batch.is_full or batch.n_bytes > 0.9 * self._batch_bytes:
                yield from self._learn(batch)
        yield from self._learn(batch)
        yield from self._kept
        self._kept, self._bytes_kept = [], 0

    @property
    def _batch_bytes(self) -> int:
        """Target batch size. Larger batches have more duplicate events, so cost less per byte."""
        if self._bytes_kept < _WARM_UP_BYTES:
            return max(_STEP_EVENTS, self._bytes_kept // 2)
        return 7 * self._bytes_kept

    def _learn(self, batch: EventCounter) -> Iterator[Counts]:
        counts = Counts.total(self._kept)
        within_limit = True
        self._kept = [counts]
        self.bytes_seen += batch.n_bytes
        self._bytes_kept += batch.n_bytes
        for events, event_counts in batch.drain():
            keys, key_ids = _index_context_keys(events)
            states = counts.states(keys)
            order = self._random.permutation(len(event_counts))
            for idx in (order[step] for step in _steps(len(order))):
                step_states = states.take(key_ids[:, idx], axis=0)
                self._adapt(
                    events[:, idx], step_states, event_counts[idx].astype(np.float32)
                )
            key_counts = np.bincount(
                key_ids.ravel(), np.tile(event_counts, _PREDICTORS)
            ).astype(np.uint64)
            self._kept.append(Counts(keys, key_counts))
            within_limit = (
                within_limit and sum(len(run.keys) for run in self._kept) <= _KEPT_KEYS
            )
            if not within_limit:
                yield from self._kept
                self._kept, self._bytes_kept = [], 0

    def _adapt(
        self, events: np.ndarray, states: np.ndarray, event_counts: np.ndarray
    ) -> None:
        """Take one AdaGrad step on the log loss, updating the mixer weights and the APM."""
        logits, gates = _compute_mixer_inputs(events, states)
        bits = _BITS.take(_get_event_bytes(events), axis=1).astype(np.float32)
        mixed = self.mixer.mix(logits, gates)
        cells = _map_cells(events, mixed)
        refined = mixed + self.mixer.corrections.take(cells)

        errors = (bits - _sigmoid(mixed)) * event_counts
        accumulators = self._squared_gradients
        for weights, accumulator, logit in zip(
            self.mixer.weights, accumulators.weights, logits
        ):
            _adagrad_step(weights, accumulator, gates, errors * logit, _MIXER_RATE)
        errors = (bits - _sigmoid(refined)) * event_counts
        _adagrad_step(
            self.mixer.corrections, accumulators.corrections, cells, errors, _MAP_RATE
        )


@dataclass(frozen=True)
class BitModel:
    """A trained model that scores events whose context buckets are loaded in `counts`."""

    counts: Counts
    mixer: Mixer

    def costs(self, events: np.ndarray) -> np.ndarray:
        """Return the negative log2 probability of each event's byte, given its context."""
        keys, key_ids = _index_context_keys(events)
        states = self.counts.states(keys)
        costs = np.empty(events.shape[1])
        for step in _steps(len(costs)):
            costs[step] = self._costs(
                events[:, step], states.take(key_ids[:, step], axis=0)
            )
        return costs

    def _costs(self, events: np.ndarray, states: np.ndarray) -> np.ndarray:
        mixed = self.mixer.mix(*_compute_mixer_inputs(events, states))
        refined = mixed + self.mixer.corrections.take(_map_cells(events, mixed))
        error_logits = np.where(
            _BITS.take(_get_event_bytes(events), axis=1), -refined, refined
        )
        nats = np.maximum(error_logits, 0) + np.log1p(np.exp(-np.abs(error_logits)))
        return nats.sum(axis=0, dtype=np.float64) / np.log(2)


def _steps(count: int) -> Iterator[slice]:
    return (
        slice(start, start + _STEP_EVENTS) for start in range(0, count, _STEP_EVENTS)
    )


def _get_event_bytes(events: np.ndarray) -> np.ndarray:
    return (events[0] >> np.uint64(56)).view(np.int64)


def _index_context_keys(events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, and an index into them for each (predictor, event)."""
    buckets = get_context_buckets(events) << np.uint64(40)
    keys = np.empty((_PREDICTORS, len(buckets)), np.uint64)
    for length in range(1, _PREDICTORS):
        context = events[0] << np.uint64(8) >> np.uint64(64 - 8 * length)
        keys[length - 1] = buckets * (length > 2) | np.uint64(length << 32) | context
    keys[-1] = (
        buckets * (get_word_depths(events[0]) > 2)
        | np.uint64(1 << WORD_BITS)
        | events[1]
    )
    keys <<= np.uint64(8)
    keys |= events[0] >> np.uint64(56)
    key_ids, distinct_keys = pd.factorize(keys.ravel(), sort=True)
    return distinct_keys, key_ids.reshape(keys.shape)


def _encode_states(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Pack each pair of counts into 16 bits: a 13-bit logit and a 3-bit confidence level."""
    zeros = zeros.astype(np.float32)
    ones = ones.astype(np.float32)
    logits = (
        np.rint(_logits(zeros, ones) / _LOGIT_UNIT).clip(-4095, 4095).astype(np.int16)
    )
    return logits << 3 | _confidence_levels(zeros + ones)


def _compute_mixer_inputs(
    events: np.ndarray, states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode states indexed by (predictor, event, bit) into the mixer's logits and gates."""
    states = np.ascontiguousarray(states.swapaxes(1, 2))
    return (states >> 3) * _LOGIT_UNIT, _select_gates(
        events, states[-2:] & (_TRUST_LEVELS - 1)
    )


def _logits(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT))


def _confidence_levels(counts: np.ndarray) -> np.ndarray:
    """Bin counts on a log scale: 0 for an unseen context, then one level per factor of about 3."""
    levels = np.ceil(np.log(counts + 1))
    return np.minimum(levels, _TRUST_LEVELS - 1).astype(np.int16)


def _select_gates(events: np.ndarray, levels: np.ndarray) -> np.ndarray:
    return get_word_depths(events[0]) * _TRUST_LEVELS**2 + (
        levels[0] * _TRUST_LEVELS + levels[1]
    )


def _map_cells(events: np.ndarray, mixed: np.ndarray) -> np.ndarray:
    bins = (mixed + _MAP_STEPS // 2).clip(0, _MAP_STEPS - 1).astype(np.int64)
    return _PREFIXES.take(_get_event_bytes(events), axis=1) * _MAP_STEPS + bins


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _adagrad_step(
    values: np.ndarray,
    accumulator: np.ndarray,
    indices: np.ndarray,
    grads: np.ndarray,
    lr: float,
) -> None:
    gradient = np.bincount(indices.ravel(), grads.ravel(), len(values))
    accumulator += gradient**2
    values += lr * gradient / np.sqrt(accumulator)
