"""A baseline unigram language model with add-one smoothing and an unbounded vocabulary.

Each text is tokenized into ASCII-lowercased words followed by an end token. Tokens are identified
by 64-bit hashes. Frequent tokens would be hot keys in a join, so their counts are broadcast and
looked up within each task. All other tokens are joined with their counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from roadledger.llm.chunks import (
    Columns,
    as_bytes,
    to_list_array,
    map_text_partitions,
    text_struct,
)
from roadledger.llm.corpus import unique_column_name
from roadledger.llm.words import Words, hash_all, sum_by_group
from roadledger.runtime.scratch import materialize

_CHUNK_BYTES = 4 << 20

# Words are never empty, so the empty string can represent the end token.
_END_TOKEN_HASH = int(hash_all([b""]).view(np.int64)[0])

_LOOKUP_SCHEMA = "n_tokens long, n_known long, log_counts double, rare array<long>"


def count_tokens(docs: DataFrame) -> DataFrame:
    """Build the model as (`token`, `occurrences`) over all texts. Null texts add only end tokens."""
    partial_counts = map_text_partitions(
        docs, _count_chunks, "token long, occurrences long", _CHUNK_BYTES
    )
    totals = partial_counts.groupBy("token").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return materialize(totals)


def score_documents(
    docs: DataFrame, counts: DataFrame, max_frequent: int = 1 << 23
) -> DataFrame:
    """Replace `text` with `n_tokens`, `n_known`, `train_tokens` and `base_score`.

    The score is the sum of log10((c + 1) / (N + V + 1)) over the tokens, where c is the token's
    training count, N is the total number of training tokens and V is the vocabulary size. An empty
    model scores everything 0. Each row is scored independently, regardless of its ID.

    Args:
        max_frequent: Bounds the number of broadcast tokens. Tokens with more than
            N / `max_frequent` occurrences are broadcast. Does not affect the result.
    """
    total, vocab_size = counts.agg(zeroifnull(F.sum("occurrences")), count("*")).first()
    is_frequent = (col("occurrences") > total // max_frequent) | (
        col("token") == _END_TOKEN_HASH
    )
    tokens, occurrences = (
        c.to_numpy() for c in counts.where(is_frequent).toArrow().columns
    )
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        (pd.Index(tokens), occurrences)
    )

    def look_up(texts: pa.Array) -> Columns:
        return _look_up_token_counts(texts, *broadcast_counts.value)

    id_col, freq_col, rare_col = (
        unique_column_name(docs, name) for name in ("_row", "_frequent", "_rare")
    )
    with_counts = docs.withColumn(
        freq_col,
        text_struct(
            docs.sparkSession, look_up, _LOOKUP_SCHEMA, _CHUNK_BYTES, shares_worker=True
        ),
    )
    freq_stats = materialize(
        with_counts.drop("text").withColumn(id_col, monotonically_increasing_id())
    )
    log_counts = F.sum(log10(col("occurrences") + 1)).alias("log_counts")
    rare_stats = (
        freq_stats.select(id_col, explode(col(freq_col)["rare"]).alias("token"))
        .join(counts.where(~is_frequent), "token")
        .groupBy(id_col)
        .agg(struct(count("*").alias("n_known"), log_counts).alias(rare_col))
    )
    n_tokens = col(freq_col)["n_tokens"]
    n_known, log_counts = (
        col(freq_col)[name] + zeroifnull(col(rare_col)[name])
        for name in ("n_known", "log_counts")
    )
    scores = {
        "n_tokens": n_tokens,
        "n_known": n_known,
        "train_tokens": lit(total).cast("long"),
        "base_score": log_counts - n_tokens * float(np.log10(total + vocab_size + 1)),
    }
    return (
        freq_stats.join(rare_stats, id_col, "left")
        .withColumns(scores)
        .drop(id_col, freq_col, rare_col)
    )


def _tokens(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the words and their vocabulary's token hashes, with the end token appended."""
    words = Words.of(pc.ascii_lower(texts))
    return words, np.append(
        hash_all(as_bytes(words.vocabulary)).view(np.int64), _END_TOKEN_HASH
    )


def _count_chunks(chunks: Iterator[pa.Array]) -> Iterator[Columns]:
    for texts in chunks:
        words, tokens = _tokens(texts)
        occurrences = sum_by_group(words.ids, None, len(tokens))
        occurrences[-1] = len(texts)
        yield {
            "token": tokens[occurrences > 0],
            "occurrences": occurrences[occurrences > 0],
        }


def _look_up_token_counts(
    texts: pa.Array, freq_tokens: pd.Index, occurrences: np.ndarray
) -> Columns:
    words, tokens = _tokens(texts)
    counts = np.append(occurrences, 0)[freq_tokens.get_indexer(tokens)]
    log_counts = np.log10(counts + 1)
    is_rare = (counts == 0)[words.ids]
    n_words = sum_by_group(words.owners, None, len(texts))
    n_rare = sum_by_group(words.owners[is_rare], None, len(texts))
    return {
        "n_tokens": n_words + 1,
        "n_known": n_words - n_rare + int(counts[-1] > 0),
        "log_counts": np.bincount(words.owners, log_counts[words.ids], len(texts))
        + log_counts[-1],
        "rare": to_list_array(tokens[words.ids[is_rare]], n_rare),
    }
