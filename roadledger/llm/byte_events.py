"""Encode texts as events for a byte-level model, in windows of bounded size.

A text is normalized to its lowercased words, each followed by a space, and then an end marker. An
*event* is one of those bytes plus its context, stored as a column of two uint64 values. The first,
its *n-gram*, packs the byte and the four preceding bytes from high to low bits. The second encodes
the current word prefix.

Words are split into *segments* of at most 64 bytes, and the word prefix resets in each. Only the
first four events of a segment, its *head*, depend on earlier text. The rest, its *body*, are
computed once per distinct segment. A window may end at any segment boundary, since the next window
needs only its trailing bytes, so a text of any length yields the same events however it is split.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from roadledger.llm.chunks import as_bytes, lengths_to_offsets
from roadledger.llm.words import mix_bits

# 0xFE and 0xFF never occur in UTF-8. Padding gives all texts the same initial context and is
# never predicted.
_SPACE, _PAD, _END = 0x20, 0xFE, 0xFF
_NORMALIZATION_TABLE = (
    bytes(range(256))
    .lower()
    .translate(bytes.maketrans(b"\t\n\v\f\r\xfe\xff", b"     ??"))
)
_TEXT_SEPARATOR = bytes([_END, _PAD, _PAD, _PAD])

CONTEXT_BYTES = 4
WORD_BITS = 39
NUM_CONTEXT_BUCKETS = 1 << 16
SEGMENT_BYTES = 64
WINDOW_BYTES = 2 << 20

# An EventCounter's capacity, and the approximate number of events in each slice it emits.
_MAX_COUNTER_EVENTS = 3 << 20
_SLICE_EVENTS = 1 << 18

# An event's bytes are read as one uint64, so this many bytes must precede the first event.
_MARGIN = 7
_SEGMENTS_PER_STEP = 8192
_COMMON_HEADS = 1 << 16

# Each byte's contribution to the word prefix hash, indexed by segment position and byte value.
_POSITIONAL_BYTE_HASHES = mix_bits(
    mix_bits(np.arange(1, (SEGMENT_BYTES << 8) + 1, dtype=np.uint64))
)


@dataclass(frozen=True)
class Window:
    """A dictionary-encoded span of normalized texts. It may start or end mid-text.

    Attributes:
        heads: The packed n-grams of the distinct head events.
        head_ids: The index into `heads` of each head event, in input order.
        segments: The distinct segments.
        segment_ids: The index into `segments` of each segment, in input order.
    """

    n_bytes: int
    heads: np.ndarray
    head_ids: np.ndarray
    segments: pa.Array
    segment_ids: np.ndarray

    @classmethod
    def of(cls, with_margin: np.ndarray) -> Window:
        data = with_margin[_MARGIN:]
        prev_bytes = with_margin[_MARGIN - 1 : -1]
        is_event = data != _PAD
        is_start = is_event & ((prev_bytes == _SPACE) | (prev_bytes == _PAD))
        is_start[0] = True
        word_starts = np.flatnonzero(is_start)
        n_splits = (np.diff(word_starts, append=len(data)) - 1) // SEGMENT_BYTES
        long_words = np.flatnonzero(n_splits)
        is_start[
            np.repeat(word_starts[long_words], n_splits[long_words])
            + SEGMENT_BYTES * (_concat_ranges(n_splits[long_words]) + 1)
        ] = True

        in_head = is_start.copy()
        for shift in range(1, CONTEXT_BYTES):
            in_head[shift:] |= is_start[:-shift]
        ngrams = _sliding_uint64_view(with_margin)[in_head & is_event] >> np.uint64(24)
        head_ids, heads = pd.factorize(ngrams, size_hint=_COMMON_HEADS)
        offsets = np.append(np.flatnonzero(is_start), len(data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        segments = segments.dictionary_encode()
        segment_ids = segments.indices.to_numpy()
        return cls(
            len(data),
            heads << np.uint64(24),
            head_ids,
            segments.dictionary,
            segment_ids,
        )

    def events(self) -> np.ndarray:
        """Return the distinct head events, followed by the body events of each distinct segment."""
        return _build_events(self.heads, self.segments)

    def sums(self, *values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield per-text sums of each array aligned with `events`. The last text is incomplete."""
        head_starts, segment_starts = self._text_starts()
        lengths = _body_lengths(self.segments)
        body_segment_ids = np.repeat(np.arange(len(lengths)), lengths)
        for event_values in values:
            body_sums = np.bincount(
                body_segment_ids, event_values[len(self.heads) :], len(lengths)
            )
            head_sums = np.add.reduceat(
                np.append(event_values[self.head_ids], 0), head_starts
            )
            yield head_sums + np.add.reduceat(
                np.append(body_sums[self.segment_ids], 0), segment_starts
            )

    def occurrences(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and `events` index of each occurrence of the selected events."""
        head_starts, segment_starts = self._text_starts()
        heads = np.flatnonzero(mask[self.head_ids])
        event_ids = np.flatnonzero(mask)
        offsets = event_ids.searchsorted(
            len(self.heads) + lengths_to_offsets(_body_lengths(self.segments))
        )
        counts = np.diff(offsets)[self.segment_ids]
        matched = np.flatnonzero(counts)
        segments = np.repeat(matched, counts[matched])
        body_ids = event_ids[
            offsets[self.segment_ids[segments]] + _concat_ranges(counts[matched])
        ]
        text_ids = np.append(
            head_starts.searchsorted(heads, "right"),
            segment_starts.searchsorted(segments, "right"),
        )
        return text_ids - 1, np.append(self.head_ids[heads], body_ids)

    def _text_starts(self) -> list[np.ndarray]:
        """Return each text's start offset in `head_ids` and in `segment_ids`."""
        is_end_head = self.heads >= np.uint64(_END << 56)
        is_end_segment = pc.equal(self.segments, _TEXT_SEPARATOR).to_numpy(
            zero_copy_only=False
        )
        end_masks = is_end_head[self.head_ids], is_end_segment[self.segment_ids]
        return [np.append(0, np.flatnonzero(mask) + 1) for mask in end_masks]


class EventCounter:
    """Accumulates head and segment counts across windows, and reports when it reaches capacity."""

    def __init__(self) -> None:
        self._clear()

    @property
    def is_full(self) -> bool:
        return self._size >= _MAX_COUNTER_EVENTS

    def add(self, window: Window) -> None:
        self._heads.append((pa.array(window.heads), np.bincount(window.head_ids)))
        self._segments.append((window.segments, np.bincount(window.segment_ids)))
        self.n_bytes += window.n_bytes
        self._unmerged += len(window.heads) + _body_lengths(window.segments).sum()
        if self._size + self._unmerged >= 1.5 * _MAX_COUNTER_EVENTS:
            self._merge()

    def drain(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Reset the counter and yield its distinct events and counts, sliced by context bucket."""
        if not self.n_bytes:
            return
        self._merge()
        (heads, head_counts), (segments, segment_counts) = *self._heads, *self._segments
        self._clear()
        events = _build_events(heads.to_numpy(), segments)
        event_counts = np.append(
            head_counts, np.repeat(segment_counts, _body_lengths(segments))
        )
        n_slices = -(-len(event_counts) // _SLICE_EVENTS)
        slice_ids = (
            get_context_buckets(events) * np.uint64(n_slices) // NUM_CONTEXT_BUCKETS
        ).astype(np.uint16)
        for indices in (
            np.flatnonzero(slice_ids == slice_id) for slice_id in range(n_slices)
        ):
            if len(indices):
                yield distinct_events(
                    events.take(indices, axis=1), event_counts[indices]
                )

    def _clear(self) -> None:
        self._heads, self._segments = [], []
        self.n_bytes = self._size = self._unmerged = 0

    def _merge(self) -> None:
        for parts in (self._heads, self._segments):
            if len(parts) > 1:
                values, counts = zip(*parts)
                encoded = pa.concat_arrays(values).dictionary_encode()
                parts[:] = [
                    (
                        encoded.dictionary,
                        np.bincount(encoded.indices, np.concatenate(counts)),
                    )
                ]
        self._size = len(self._heads[0][0]) + _body_lengths(self._segments[0][0]).sum()
        self._unmerged = 0


def iter_windows(
    texts: pa.Array, sizes: Iterable[int] | None = None
) -> Iterator[Window]:
    """Yield consecutive windows of roughly `sizes` bytes. Each size must exceed a segment."""
    normalized = _normalize_texts(texts)
    start = _MARGIN
    sizes = iter(sizes or repeat(WINDOW_BYTES))
    while start < len(normalized):
        end = min(start + next(sizes), len(normalized))
        sep_pos = normalized.rfind(_END, start, end)
        word_start = max(
            start,
            normalized.rfind(_SPACE, start, end) + 1,
            sep_pos + len(_TEXT_SEPARATOR),
        )
        end = word_start + max(end - word_start, 0) // SEGMENT_BYTES * SEGMENT_BYTES
        yield Window.of(np.frombuffer(normalized, np.uint8)[start - _MARGIN : end])
        start = end


def count_events(chunks: Iterable[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (events, counts) in batches of bounded size. An event may appear in several batches."""
    counter = EventCounter()
    for window in (window for texts in chunks for window in iter_windows(texts)):
        counter.add(window)
        if counter.is_full:
            yield from counter.drain()
    yield from counter.drain()


def distinct_events(
    events: np.ndarray, event_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    codes, hashes = pd.factorize(hash_events(events))
    distinct = np.empty((2, len(hashes)), np.uint64)
    distinct[0][codes], distinct[1][codes] = events
    return distinct, np.bincount(codes, event_counts)


def hash_events(events: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each event."""
    return (mix_bits(events[0] >> np.uint64(24)) + events[1]).view(np.int64)


def get_context_buckets(events: np.ndarray) -> np.ndarray:
    """Return a nonzero hash of the three-byte suffix shared by each event's longer contexts."""
    suffixes = events[0] >> np.uint64(32) & np.uint64(0xFFFFFF)
    return np.maximum(mix_bits(suffixes) >> np.uint64(48), 1)


def get_word_depths(ngrams: np.ndarray) -> np.ndarray:
    """Return how many of each packed n-gram's four context bytes belong to the current word."""
    depths = np.full(len(ngrams), CONTEXT_BYTES)
    for depth in reversed(range(CONTEXT_BYTES)):
        prev_bytes = (ngrams >> np.uint64(48 - 8 * depth)).astype(np.uint8)
        depths[(prev_bytes == _SPACE) | (prev_bytes == _PAD)] = depth
    return depths


def _normalize_texts(texts: pa.Array) -> bytes:
    suffix = bytes([_SPACE]) + _TEXT_SEPARATOR
    parts = (
        part
        for text in as_bytes(texts)
        for part in (text.translate(_NORMALIZATION_TABLE), suffix)
    )
    data = np.frombuffer(
        b"".join([_TEXT_SEPARATOR.rjust(_MARGIN, b"?"), *parts]), np.uint8
    )
    keep_mask = data != _SPACE
    keep_mask[1:] |= keep_mask[:-1] & (data[:-1] != _PAD)
    return data[keep_mask].tobytes()


def _build_events(heads: np.ndarray, segments: pa.Array) -> np.ndarray:
    offsets = len(heads) + lengths_to_offsets(_body_lengths(segments))
    events = np.empty((2, offsets[-1]), np.uint64)
    depths = get_word_depths(heads).view(np.uint64)
    prefixes = (heads << np.uint64(8) >> np.uint64(32)) >> (
        CONTEXT_BYTES - depths
    ) * np.uint64(8)
    events[:, : len(heads)] = heads, depths << np.uint64(32) | prefixes
    for start in range(0, len(segments), _SEGMENTS_PER_STEP):
        batch = segments[start : start + _SEGMENTS_PER_STEP]
        events[:, offsets[start] : offsets[start + len(batch)]] = (
            _encode_segment_bodies(batch)
        )
    return events


def _encode_segment_bodies(segments: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.binary_length(segments).to_numpy()
    positions = _concat_ranges(lengths)
    concatenated = pa.concat_arrays(
        [pa.array([bytes(_MARGIN)], segments.type), segments]
    )
    with_margin = np.frombuffer(
        concatenated.buffers()[2], np.uint8, _MARGIN + len(positions)
    )
    byte_hashes = _POSITIONAL_BYTE_HASHES[positions << 8 | with_margin[_MARGIN:]]
    sums = np.cumsum(byte_hashes) - byte_hashes
    body = np.flatnonzero(positions >= CONTEXT_BYTES)
    prefix_hashes = (sums[body] - sums[body - positions[body]]) >> np.uint64(
        64 - WORD_BITS
    )
    return _sliding_uint64_view(with_margin)[body] & ~np.uint64(0xFFFFFF), prefix_hashes


def _body_lengths(segments: pa.Array) -> np.ndarray:
    return np.maximum(pc.binary_length(segments).to_numpy() - CONTEXT_BYTES, 0)


def _sliding_uint64_view(with_margin: np.ndarray) -> np.ndarray:
    return np.ndarray(len(with_margin) - _MARGIN, "<u8", with_margin, strides=1)


def _concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(n)` for each n in `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
