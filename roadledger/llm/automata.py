"""Count transducers: deterministic acyclic automata that map word sequences to weights.

A *label* is a word followed by one space, and a *key* is the concatenation of a path's labels.
Labels are prefix-free, so sorting keys bytewise is equivalent to sorting paths label by label. The
weight on a path's last arc is that key's count. Paths share prefixes, as in a trie. Suffixes aren't
merged because they rarely have the same counts, so arcs don't need to store their target state.

A transducer may cover a single key range. Arcs that are only prefixes leading into that range have
weight 0.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from operator import methodcaller

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from roadledger.llm.chunks import lengths_to_offsets

# To sort a shard, the state, label and word position are bit-packed into one 64-bit integer.
_FIELD_BITS = 21
_FIELD_MASK = (1 << _FIELD_BITS) - 1
MAX_SHARD_WORDS = 1 << _FIELD_BITS

_SPACE = 0x20
_LABEL_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class Level:
    """Arcs at one depth, sorted by source state and label. Arc n leads to the next level's state n.

    Attributes:
        fans: Out-degree of each state at this depth.
    """

    fans: np.ndarray
    labels: pa.Array
    weights: np.ndarray

    @cached_property
    def firsts(self) -> np.ndarray:
        return lengths_to_offsets(self.fans)

    @property
    def sources(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.fans)), self.fans)


@dataclass(frozen=True)
class Transducer:
    """A count transducer stored as levels of arcs, ordered by depth from the start state."""

    levels: Sequence[Level]

    @classmethod
    def of_shard(
        cls,
        words: pa.Array,
        max_lengths: np.ndarray,
        tags: pa.Array,
        tag_ids: np.ndarray,
        longest: int,
    ) -> Transducer:
        """Count all n-grams of up to `longest` words, each prefixed with its tag.

        Uses incremental construction from sorted keys, one depth at a time: an n-gram reuses the
        previous n-gram's arc while their prefixes match, and adds a new arc where they diverge.

        Args:
            words: The shard's labels in text order.
            max_lengths: Maximum n-gram length, in words, at each start position.
            tag_ids: Index into `tags` for each start position.
        """
        positions = np.arange(len(max_lengths))
        states = np.zeros_like(positions)
        n_states = 1
        levels = []
        alphabet, ranks = _rank_labels(tags)
        symbols = ranks[tag_ids]
        vocabulary, word_ranks = _rank_labels(words)
        for depth in range(longest + 1):
            ngrams = np.sort(
                (states << _FIELD_BITS | symbols) << _FIELD_BITS | positions
            )
            transitions = ngrams >> _FIELD_BITS
            positions = ngrams & _FIELD_MASK
            is_new_arc = np.diff(transitions, prepend=-1) != 0
            run_starts = np.flatnonzero(is_new_arc)
            arcs = transitions[run_starts]
            weights = np.diff(run_starts, append=len(transitions))
            out_degrees = np.bincount(arcs >> _FIELD_BITS, minlength=n_states)
            levels.append(
                Level(out_degrees, alphabet.take(arcs & _FIELD_MASK), weights)
            )

            can_extend = max_lengths[positions] > depth
            states = (np.cumsum(is_new_arc) - 1)[can_extend]
            n_states = len(arcs)
            positions = positions[can_extend]
            alphabet = vocabulary
            symbols = word_ranks[positions + depth]
        return cls(levels)

    @classmethod
    def union(cls, operands: Sequence[Transducer], min_weight: int = 1) -> Transducer:
        """Merge transducers that cover the same key range, summing the weights of matching keys.

        Keys with a total weight below `min_weight` are pruned. An n-gram is never more frequent
        than its prefix, so the descendants of a pruned key are skipped without being compared.
        """
        merged_states = np.zeros(len(operands), np.int64)
        n_states = 1
        levels = []
        for input_levels in zip(*(operand.levels for operand in operands)):
            sources = np.repeat(
                merged_states,
                np.concatenate([level.fans for level in input_levels], dtype=int),
            )
            active_arcs = np.flatnonzero(sources >= 0)
            labels = pa.concat_arrays([level.labels for level in input_levels]).take(
                active_arcs
            )
            alphabet, ranks = _rank_labels(labels)
            arcs, targets = np.unique(
                sources[active_arcs] << 32 | ranks, return_inverse=True
            )
            weights = np.zeros(len(arcs), np.int64)
            input_weights = np.concatenate(
                [level.weights for level in input_levels], dtype=np.int64
            )
            np.add.at(weights, targets, input_weights[active_arcs])

            keep_mask = (weights >= min_weight) | (weights == 0)
            out_degrees = np.bincount(arcs[keep_mask] >> 32, minlength=n_states)
            levels.append(
                Level(
                    out_degrees,
                    alphabet.take(arcs[keep_mask] & _LABEL_MASK),
                    weights[keep_mask],
                )
            )
            merged_states = np.full(len(sources), -1)
            n_states = int(keep_mask.sum())
            merged_states[active_arcs] = np.where(
                keep_mask, np.cumsum(keep_mask) - 1, -1
            )[targets]
        return cls(levels)

    def split(self, cuts: Sequence[bytes]) -> Iterator[tuple[int, Transducer]]:
        """Yield (index, transducer) per non-empty key range. `cuts` are inclusive lower bounds."""
        start = [(0, 0)] * len(self.levels)
        end = [(len(level.weights),) * 2 for level in self.levels]
        for range_index, (low, high) in enumerate(
            pairwise([start, *map(self._border, cuts), end])
        ):
            if any(
                arc_start < arc_end for (_, arc_start), (_, arc_end) in zip(low, high)
            ):
                yield range_index, self._between(low, high)

    def compose(self, keys: pa.Array) -> np.ndarray:
        """Look up each key's weight by composing with its linear acceptor. Missing keys return 0."""
        keys = keys.cast(pa.large_binary())
        lengths = pc.count_substring(keys, " ").to_numpy()
        labels = decode_labels(np.frombuffer(_concat_bytes(keys), np.uint8))
        offsets = lengths_to_offsets(lengths)
        weights = np.zeros(len(keys), np.int64)
        active_keys = np.flatnonzero(lengths)
        states = np.zeros_like(active_keys)
        for depth, level in enumerate(self.levels):
            encoded = level.labels.dictionary_encode()
            arcs = pd.Index(level.sources << 32 | encoded.indices.to_numpy())
            symbols = pc.index_in(
                labels.take(offsets[active_keys] + depth), encoded.dictionary
            )
            states = arcs.get_indexer(states << 32 | symbols.fill_null(-1).to_numpy())
            active_keys = active_keys[states >= 0]
            states = states[states >= 0]
            is_complete = lengths[active_keys] == depth + 1
            weights[active_keys[is_complete]] = level.weights[states[is_complete]]
            active_keys = active_keys[~is_complete]
            states = states[~is_complete]
        return weights

    def paths(self) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield the keys that end at each depth, along with their weights."""
        keys = pa.array([b""], pa.large_binary())
        separator = keys[0]
        for level in self.levels:
            keys = pc.binary_join_element_wise(
                keys.take(level.sources), level.labels, separator
            )
            nonzero_indices = np.flatnonzero(level.weights)
            yield keys.take(nonzero_indices), level.weights[nonzero_indices].astype(
                np.int64
            )

    def pack(self) -> tuple[bytes, bytes]:
        """Serialize to compressed labels and compressed, byte-shuffled integers."""
        header = [len(self.levels), *(len(level.weights) for level in self.levels)]
        arrays = (
            array for level in self.levels for array in (level.fans, level.weights)
        )
        numbers = np.concatenate([header, *arrays])
        numbers = numbers.astype(np.min_scalar_type(-numbers.max() - 1))
        shuffled_bytes = (
            numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
        )
        labels = b"".join(_concat_bytes(level.labels) for level in self.levels)
        compressor = zstandard.ZstdCompressor(level=1)
        return compressor.compress(labels), bytes(
            [numbers.itemsize]
        ) + compressor.compress(shuffled_bytes)

    @classmethod
    def unpack(cls, packed_labels: bytes, packed_numbers: bytes) -> Transducer:
        labels = decode_labels(
            np.frombuffer(zstandard.decompress(packed_labels), np.uint8)
        )
        itemsize = packed_numbers[0]
        shuffled_bytes = zstandard.decompress(packed_numbers[1:])
        numbers = (
            np.frombuffer(shuffled_bytes, np.uint8)
            .reshape(itemsize, -1)
            .T.ravel()
            .view(f"i{itemsize}")
        )
        depth, n_states, levels = int(numbers[0]), 1, []
        arc_counts = numbers[1 : depth + 1].tolist()
        numbers = numbers[depth + 1 :]
        for n_arcs in arc_counts:
            out_degrees = numbers[:n_states]
            weights = numbers[n_states : n_states + n_arcs]
            levels.append(Level(out_degrees, labels[:n_arcs], weights))
            labels = labels[n_arcs:]
            numbers = numbers[n_states + n_arcs :]
            n_states = n_arcs
        return cls(levels)

    def _border(self, split_key: bytes) -> list[tuple[int, int]]:
        """Return (first required arc, first in-range arc) per level for keys >= `split_key`."""
        boundary, state, suffix = [], 0, bytes(split_key)
        for level in self.levels:
            low = position = int(level.firsts[state])
            if suffix:
                high = int(level.firsts[state + 1])
                position = bisect_left(
                    level.labels, suffix, low, high, key=methodcaller("as_py")
                )
            prev_label = level.labels[position - 1].as_py() if position > low else None
            is_prefix = prev_label is not None and suffix.startswith(prev_label)
            state, suffix = (
                (position - 1, suffix[len(prev_label) :])
                if is_prefix
                else (position, b"")
            )
            boundary.append((state, position))
        return boundary

    def _between(
        self, low: list[tuple[int, int]], high: list[tuple[int, int]]
    ) -> Transducer:
        levels, states = [], slice(0, 2)
        for level, (prefix_start, range_start), (_, end) in zip(self.levels, low, high):
            bounds = np.minimum(np.maximum(level.firsts[states], prefix_start), end)
            weights = level.weights[prefix_start:end].copy()
            weights[: range_start - prefix_start] = 0
            levels.append(
                Level(bounds[1:] - bounds[:-1], level.labels[prefix_start:end], weights)
            )
            states = slice(prefix_start, end + 1)
        return Transducer(levels)


def decode_labels(label_bytes: np.ndarray) -> pa.Array:
    """Split a byte array into space-terminated labels without copying the data."""
    offsets = np.append(0, np.flatnonzero(label_bytes == _SPACE) + 1)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(label_bytes)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _concat_bytes(values: pa.Array) -> bytes | pa.Buffer:
    """Return the concatenated bytes of all values."""
    if not len(values):
        return b""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[int(offsets[0]) : int(offsets[-1])]


def _rank_labels(labels: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted distinct labels and each input label's index into them."""
    encoded = labels.dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    return encoded.dictionary.take(order), ranks[encoded.indices.to_numpy()]
