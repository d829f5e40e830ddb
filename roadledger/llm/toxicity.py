"""A toxicity classifier: sparse logistic regression, trained in shards and broadcast for scoring.

Labelled texts are hash-partitioned into shards that each fit in one task. Every shard is trained
with FTRL-Proximal (see `ftrl`) and the weights are averaged. Text is the model's only input.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from roadledger.llm import ftrl
from roadledger.llm.chunks import CHUNK_BYTES, Columns, text_struct
from roadledger.llm.corpus import unique_column_name, with_struct_fields
from roadledger.runtime.scratch import materialize
from roadledger.runtime.session import shuffle_partitions
from roadledger.runtime.workers import ship_library

THRESHOLD = 0.7


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    hyperparams: ftrl.Hyperparameters = ftrl.Hyperparameters(),
    max_per_label: int = 20_000,
    shard_bytes: int = 12 << 20,
    max_weights: int = 4_000_000,
) -> ftrl.SparseModel:
    """Train on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Null IDs and labels are ignored, an ID with conflicting labels is treated as toxic, and an ID
    with several texts counts once. With no training examples, the model scores everything 0.5.

    Args:
        max_per_label: Maximum number of training documents per class. Larger classes are
            downsampled by ID hash, so the minority class is downsampled last. The intercept is
            corrected for both sampling rates, so scores reflect the class distribution of all
            labelled documents.
        shard_bytes: Target bytes of text per shard. A task needs about ten times as much memory.
        max_weights: Maximum model size to broadcast. Weights are never pruned: exceeding the limit
            raises a `ValueError`.
    """
    ship_library(docs.sparkSession)
    valid_labels = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("y"))
    )
    matched = materialize(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    counts = matched.agg(*(count_if(col("y") == y) for y in (1, 0))).first()
    toxic_rate, clean_rate = (
        max_per_label / n if n > max_per_label > 0 else 1 for n in counts
    )
    toxic, clean = (
        matched.where(col("y") == y).orderBy(xxhash64("doc_id")) for y in (1, 0)
    )
    sampled = toxic.limit(max_per_label).union(clean.limit(max_per_label))
    examples = materialize(
        docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    )
    sizes = examples.groupBy("doc_id").agg(F.max(octet_length("text")).alias("size"))
    n_shards = math.ceil((sizes.agg(F.sum("size")).first()[0] or 1) / shard_bytes)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        model = ftrl.fit(
            shard["text"].combine_chunks(), shard["y"].to_numpy(), hyperparams
        )
        correction = math.log(clean_rate / toxic_rate) * (
            model.features == ftrl.INTERCEPT
        )
        return pa.table(
            {"feature": model.features, "weight": model.weights + correction}
        )

    weights_df = (
        examples.groupBy("doc_id", "y")
        .agg(F.max("text").alias("text"))
        .withColumn("shard", pmod(F.hash("doc_id"), lit(n_shards)))
        .repartition(max(shuffle_partitions(docs.sparkSession), 4 * n_shards), "shard")
        .groupBy("shard")
        .applyInArrow(fit_shard, "feature long, weight double")
        .groupBy("feature")
        .agg((F.sum("weight") / n_shards).alias("weight"))
    )
    weights = weights_df.limit(max_weights + 1).toArrow().sort_by("feature")
    if weights.num_rows > max_weights:
        raise ValueError(
            f"the model has over {max_weights} weights; raise l1 or max_weights"
        )
    return ftrl.SparseModel(weights["feature"].to_numpy(), weights["weight"].to_numpy())


def score_documents(
    docs: DataFrame, model: ftrl.SparseModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, else 0).

    The full text is scored without a shuffle. A null or empty text gets the model's prior.
    """
    return with_struct_fields(docs, _verdict(docs, model, threshold))


def drop_toxic(
    docs: DataFrame, model: ftrl.SparseModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    prediction_col = unique_column_name(docs, "_verdict")
    scored = docs.withColumn(prediction_col, _verdict(docs, model, threshold))
    return scored.where(col(prediction_col)["predicted"] == 0).drop(prediction_col)


def _verdict(docs: DataFrame, model: ftrl.SparseModel, threshold: float) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Columns:
        scores = broadcast_model.value.probabilities(texts)
        return {"score": scores, "predicted": (scores >= threshold).astype("int32")}

    return text_struct(
        docs.sparkSession, predict, "score double, predicted int", CHUNK_BYTES // 2
    )
