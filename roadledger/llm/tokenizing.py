"""Encode texts with a `tokenizers` file, running the tokenizer once per distinct word.

Common pre-tokenizers always split at the whitespace before a word, and between a letter and a
following period or comma. Texts are therefore split into segments at these boundaries, and each
segment's token IDs are cached. If this changes the token IDs of a probe text, the encoder falls
back to tokenizing whole texts.
"""

from __future__ import annotations

import os
from array import array
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from roadledger.llm.chunks import as_bytes, lengths_to_offsets

ID_TYPE = np.dtype("<u4")

_REMEMBERED_PIECES = 600_000
_LONGEST_REMEMBERED = 48
_PIECES_PER_CALL = 64

_PROBE = "It's  a probe,\n\n of 1234 56 words... \r\n\tEND.\nNext\n$x = 'of the' ΟΔΟΣ école 中 文 \n"

# UTF-8 leading bytes that can never start a whitespace character.
_STARTS_WORD = np.zeros(256, bool)
_STARTS_WORD[0x21:0x7F] = _STARTS_WORD[0xC3:0xE1] = _STARTS_WORD[0xE4:] = True


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[SharedTokenizer]:
    """Broadcast the tokenizer definition (a few megabytes) so executors don't need the file."""
    return spark.sparkContext.broadcast(
        SharedTokenizer(Path(path).read_text(encoding="utf-8"))
    )


@dataclass(frozen=True)
class SharedTokenizer:
    """A serialized tokenizer. Each worker caches the encoder while its tasks use this instance."""

    definition: str

    @cached_property
    def encoder(self) -> Encoder:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Encoder(Tokenizer.from_str(self.definition))

    def highest_id(self) -> int:
        return max(Tokenizer.from_str(self.definition).get_vocab().values())


class Encoder:
    """Produces the same IDs as `tokenizer.encode(text, add_special_tokens=False)`, untruncated."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._remembered: dict[bytes, bytes] = {}
        # Added tokens are split off first, so whitespace before one is tokenized as trailing space.
        added = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._starts_word = _STARTS_WORD.copy()
        self._starts_word[[token[0] for token in added]] = False
        probe = [_PROBE.encode(), *(b"a %b b" % token for token in added)]
        self.by_pieces = self._encode_pieces(probe) == self._encode_whole(probe)

    def encode(self, texts: pa.Array, end_id: int) -> list[bytes]:
        """Return each text's token IDs followed by `end_id`, serialized as an `ID_TYPE` array."""
        encode = self._encode_pieces if self.by_pieces else self._encode_whole
        end_bytes = np.array([end_id], ID_TYPE).tobytes()
        return [ids + end_bytes for ids in encode(as_bytes(texts).tolist())]

    def _encode_whole(self, texts: list[bytes]) -> list[bytes]:
        ids = []
        for start in range(0, len(texts), _PIECES_PER_CALL):
            batch = [
                t.decode(errors="replace")
                for t in texts[start : start + _PIECES_PER_CALL]
            ]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [array("I", encoding.ids).tobytes() for encoding in encodings]
        return ids

    def _encode_pieces(self, texts: list[bytes]) -> list[bytes]:
        segments, offsets = _split_texts(texts, self._starts_word)
        encoded = segments.dictionary_encode()
        ids = np.array(self._recall(as_bytes(encoded.dictionary).tolist()), object)
        ordered_ids = ids[encoded.indices.to_numpy()].tolist()
        return [
            b"".join(ordered_ids[start:end]) for start, end in zip(offsets, offsets[1:])
        ]

    def _recall(self, segments: list[bytes]) -> list[bytes]:
        if len(self._remembered) > _REMEMBERED_PIECES:
            # Evict the newest cache entries, which tend to be the rarest segments.
            for _ in range(len(self._remembered) // 4):
                self._remembered.popitem()
        ids = list(map(self._remembered.get, segments))
        misses = [i for i, segment_ids in enumerate(ids) if segment_ids is None]
        for i, segment_ids in zip(
            misses, self._encode_whole([segments[i] for i in misses])
        ):
            ids[i] = segment_ids
            if len(segments[i]) <= _LONGEST_REMEMBERED:
                self._remembered[segments[i]] = segment_ids
        return ids


def _split_texts(
    texts: list[bytes], starts_word: np.ndarray
) -> tuple[pa.Array, list[int]]:
    """Split texts into a flat array of segments and return it with each text's offsets into it."""
    joined = b"".join(texts)
    data = np.frombuffer(joined, np.uint8)
    text_starts = lengths_to_offsets(np.fromiter(map(len, texts), np.int64))
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = ((data == ord(" ")) | (data == ord("\n")))[:-1] & starts_word[
        data[1:]
    ]
    after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    is_split[1:-1] |= after_letter & ((data[1:] == ord(".")) | (data[1:] == ord(",")))
    # Don't treat a text's trailing whitespace as preceding the next text's first word.
    is_split[text_starts[1:] - 1] = False
    is_split[text_starts] = True
    splits = np.flatnonzero(is_split)
    buffers = [None, pa.py_buffer(splits), pa.py_buffer(joined)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(splits) - 1, buffers)
    return segments, np.searchsorted(splits, text_starts).tolist()
