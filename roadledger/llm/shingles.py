"""Build shingle sets for a batch of texts and compare two blocks of sets within a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roadledger.llm.chunks import lengths_to_offsets
from roadledger.llm.words import Words, hash_all, sum_by_group, window_hashes


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct `width`-word shingle hashes, ignoring ASCII case.

    A text with fewer words gets a single shingle of all its words. A text with no words gets none.
    """
    words = Words.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    offsets = lengths_to_offsets(sum_by_group(words.owners, None, len(texts)))
    windows, starts = window_hashes(hashes, words.owners, range(width))
    sets = []
    for i, shingles in enumerate(
        np.split(windows, np.searchsorted(starts, offsets[1:-1]))
    ):
        if len(shingles):
            shingles.sort()
            shingles = shingles[np.append(True, shingles[1:] != shingles[:-1])]
        elif len(word_hashes := hashes[offsets[i] : offsets[i + 1]]):
            shingles = hash_all([word_hashes])
        sets.append(shingles)
    return sets


class SetIndex:
    """An inverted index over a column of sets."""

    def __init__(self, sets: pa.ChunkedArray) -> None:
        sets = sets.combine_chunks()
        encoded = sets.flatten().dictionary_encode()
        self._tokens = encoded.indices.to_numpy()
        self._set_bounds = lengths_to_offsets(pc.list_value_length(sets).to_numpy())
        self._owners = pc.list_parent_indices(sets).to_numpy()[np.argsort(self._tokens)]
        self._token_bounds = lengths_to_offsets(np.bincount(self._tokens))
        self._marks = np.zeros(len(encoded.dictionary), bool)

    def touching(self, row: int) -> np.ndarray:
        """Return a boolean mask of the sets that share a token with the set at `row`."""
        mask = np.zeros(len(self._set_bounds) - 1, bool)
        mask[
            self._owners[_expand_spans(self._token_bounds, self._tokens_of(row))[0]]
        ] = True
        return mask

    def overlaps(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Count the tokens `row` shares with each set in `other_rows`. Each must be non-empty."""
        positions, starts = _expand_spans(self._set_bounds, other_rows)
        self._marks[self._tokens_of(row)] = True
        counts = np.add.reduceat(
            self._marks[self._tokens[positions]], starts, dtype=np.int64
        )
        self._marks[self._tokens_of(row)] = False
        return counts

    def _tokens_of(self, row: int) -> np.ndarray:
        return self._tokens[self._set_bounds[row] : self._set_bounds[row + 1]]


def find_block_matches(
    sets: pa.Table,
    prefix_cols: Sequence[str],
    threshold: Fraction,
    skip_connected: bool,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each `set_id` in block `low` with its Jaccard matches in block `high`.

    The two blocks may be the same. A pair is verified only if it shares a token in every column of
    `prefix_cols`. With `skip_connected`, pairs already connected by a `star` or by earlier matches
    are omitted.
    """
    ids, sizes, blocks, groups = (
        sets[c].to_numpy() for c in ("set_id", "n", "block", "star")
    )
    prefix_indexes = [SetIndex(sets[c]) for c in prefix_cols]
    shared_index = SetIndex(sets["shared"])
    is_eligible = blocks == sets["high"].to_numpy()
    for row in np.flatnonzero(blocks == sets["low"].to_numpy()):
        is_eligible[row] = False
        is_candidate = is_eligible & (groups != groups[row])
        for prefix_index in prefix_indexes:
            is_candidate &= prefix_index.touching(row)
        if not len(candidates := np.flatnonzero(is_candidate)):
            continue
        overlaps = shared_index.overlaps(row, candidates)
        union_sizes = sizes[row] + sizes[candidates] - overlaps
        matches = candidates[
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        ]
        if skip_connected:
            to_merge, first_idx = np.unique(groups[matches], return_index=True)
            groups = np.where(np.isin(groups, to_merge), groups[row], groups)
            matches = matches[first_idx]
        yield ids[row], ids[matches]


def _expand_spans(
    offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected spans' concatenated positions and each span's start in that array."""
    lengths = offsets[indices + 1] - offsets[indices]
    starts = lengths_to_offsets(lengths)
    return (
        np.arange(starts[-1]) + np.repeat(offsets[indices] - starts[:-1], lengths),
        starts[:-1],
    )
