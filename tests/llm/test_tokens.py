"""Tests for tokenization and token store round trips."""

import hashlib
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import col
from tokenizers import Tokenizer, pre_tokenizers

from roadledger.llm import queries, tokenizing
from roadledger.llm.corpus import read_documents
from roadledger.llm.token_store import MAGIC, read_tokens, write_tokens
from roadledger.llm.tokenizing import Encoder, resolve_tokenizer_path
from roadledger.runtime.session import temporary_settings
from tests.compare import assert_rows_equal, rows_of, fetch_sql_rows
from tests.llm.samples import frame, edge_case_texts, prose

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def reference_encode(tokenizer, texts, end_id=2):
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [
        np.array([*encoding.ids, end_id], "<u4").tobytes() for encoding in encodings
    ]


def load(name=BYTE_LEVEL_TOKENIZER):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def test_cached_encoding_matches_tokenizer_output(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_PIECES", 50)
    rng = random.Random(0)
    parts = [*"   \n\n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u0301..,,'!1Σé中😀"]
    parts += ["'s", "the", " the", " ~", "A", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(20))) for _ in range(5000)]
    encoder = Encoder(load(name))
    assert encoder.by_pieces
    for batch in (texts, edge_case_texts()[1:], [""]):
        assert encoder.encode(pa.array(batch), 2) == reference_encode(load(name), batch)


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = load()
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    texts = ["one.\ntwo, three"]
    assert Encoder(tokenizer).encode(pa.array(texts), 2) == reference_encode(
        tokenizer, texts
    )


@pytest.mark.parametrize("folder", ["medium_dir", "odd_corpus"])
def test_round_trip_over_many_shards(spark, request, folder):
    folder = request.getfixturevalue(folder)
    doc_ids, texts = zip(
        *fetch_sql_rows(folder, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )
    encoded = reference_encode(load(), texts)
    lengths = [len(token_bytes) // 4 for token_bytes in encoded]
    expected = zip(
        doc_ids, accumulate(lengths, initial=0), lengths, map(zlib.crc32, encoded)
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows_equal(queries.stored_tokens(spark, folder), expected)


def test_all_edge_case_rows_are_stored_contiguously(
    spark, unruly, unruly_rows, tmp_path
):
    folder = str(tmp_path / "with blank")
    write_tokens(
        unruly, folder, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER), end_id=70_000
    )
    stored = rows_of(read_tokens(spark, folder).orderBy("start"))
    doc_ids, texts = zip(*unruly_rows)
    assert_rows_equal(
        [(i, token_bytes) for i, _, token_bytes in stored],
        zip(doc_ids, reference_encode(load(), texts, 70_000)),
    )
    assert [row[0] for row in stored] == sorted(
        doc_ids, key=lambda i: -1 if i is None else i
    )
    assert [row[1] for row in stored[1:]] == list(
        accumulate(len(r[2]) // 4 for r in stored[:-1])
    )


def test_document_is_readable_without_spark_and_dictionary_improves_compression(
    spark, medium_dir, tmp_path
):
    docs = read_documents(spark, medium_dir)
    write_tokens(
        docs,
        str(tmp_path),
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        end_id=2,
        shard_bytes=1,
    )
    assert len(list(tmp_path.glob("shards/*.bin"))) > 1
    dictionary = (tmp_path / "dictionary.zdict").read_bytes()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    size_with_dict = size_without_dict = 0
    for entry in pq.read_table(
        tmp_path / "index", filters=[("n_tokens", "<", 200)]
    ).to_pylist():
        shard = (tmp_path / "shards" / entry["shard"]).read_bytes()
        assert shard.startswith(MAGIC + hashlib.sha256(dictionary).digest())
        token_bytes = decompressor.decompress(
            shard[entry["offset"] :][: entry["n_bytes"]]
        )
        size_with_dict += entry["n_bytes"]
        size_without_dict += len(zstandard.compress(token_bytes))
    assert size_with_dict < 0.85 * size_without_dict
    tokens_df = read_tokens(
        spark, str(tmp_path), col("doc_id") == entry["doc_id"]
    ).select("ids")
    assert rows_of(tokens_df) == [
        (np.frombuffer(token_bytes, "<u2").astype("<u4").tobytes(),)
    ]


def test_store_ignores_orphan_shards_and_rejects_overwrite_and_dictionary_mismatch(
    spark, tmp_path
):
    write_args = (
        frame(spark, [(1, "text")]),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        2,
    )
    write_tokens(*write_args)
    with pytest.raises(FileExistsError):
        write_tokens(*write_args)
    (shard,) = tmp_path.glob("shards/*.bin")
    (tmp_path / "shards" / "left-by-a-lost-task.bin").write_bytes(shard.read_bytes())
    assert read_tokens(spark, str(tmp_path)).count() == 1
    # Simulate corruption by zeroing the dictionary hash in the shard header.
    shard.write_bytes(MAGIC + bytes(32) + shard.read_bytes()[40:])
    with pytest.raises(PythonException, match="another dictionary"):
        read_tokens(spark, str(tmp_path)).count()


@pytest.mark.parametrize("n_texts, n_words", [(200, 1500), (1, 30), (3000, 0)])
def test_writes_dictionary_for_long_few_or_empty_texts(
    spark, tmp_path, n_texts, n_words
):
    rng = random.Random(0)
    texts = [prose(rng, n_words) for _ in range(n_texts)]
    write_tokens(
        frame(spark, enumerate(texts)),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER),
        2,
    )
    dictionary = (tmp_path / "dictionary.zdict").read_bytes()
    is_trained = zstandard.ZstdCompressionDict(dictionary).dict_id() != 0
    assert dictionary and is_trained == (n_texts > 1)
    assert_rows_equal(
        read_tokens(spark, str(tmp_path)).drop("start"),
        enumerate(reference_encode(load(), texts)),
    )
