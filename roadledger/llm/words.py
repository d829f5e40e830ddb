"""Vectorized word tokenization and n-gram hashing for chunks of texts."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roadledger.llm.chunks import as_bytes

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a chunk of texts, in order, split on ASCII whitespace.

    Attributes:
        vocabulary: The distinct words. May contain unused entries.
        ids: The vocabulary index of each word.
        owners: The index of the text that each word belongs to.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).to_numpy()
        unfiltered = cls(encoded.dictionary, encoded.indices.to_numpy(), text_indices)
        return unfiltered.respelt(encoded.dictionary)

    def respelt(self, vocabulary: pa.Array) -> Words:
        """Return a copy with the vocabulary replaced, dropping words that become empty."""
        is_nonempty = (pc.binary_length(vocabulary).to_numpy() > 0)[self.ids]
        return Words(vocabulary, self.ids[is_nonempty], self.owners[is_nonempty])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across chunks."""
        return hash_all(as_bytes(self.vocabulary))[self.ids]


def hash_all(values: Iterable[bytes | np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash of each byte sequence."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = values * GOLDEN_RATIO_64
    values ^= values >> np.uint64(32)
    values *= GOLDEN_RATIO_64
    return values


def window_hashes(
    hashes: np.ndarray, text_indices: np.ndarray, offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words at the ascending `offsets` of every sliding window within a single text.

    Returns the hashes and the index of each window's first word.
    """
    max_offset = offsets[-1]
    n_windows = max(len(hashes) - max_offset, 0)
    combined = np.full(n_windows, max_offset, np.uint64)
    for offset in offsets:
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    starts = np.flatnonzero(text_indices[:n_windows] == text_indices[max_offset:])
    return mix_bits(combined[starts]), starts


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray | None, n_groups: int
) -> np.ndarray:
    """Return the integer sum of `values` per group, or the group sizes if `values` is None."""
    return np.bincount(group_ids, values, n_groups).astype(np.int64)
