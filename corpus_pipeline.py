"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return the `documents` schema. `run` materializes each result in shared scratch storage and
reads it back, so losing an executor only recomputes that executor's tasks for a single stage.

Every stage processes texts of any length without truncation and returns empty output for empty
input. All but the last pass extra columns through unchanged.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from roadledger.llm import jaccard, mixing, packing, quality, queries, toxicity
from roadledger.llm.corpus import read_documents
from roadledger.runtime.scratch import materialize_result


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity classifier on the labels in `sf_dir` and drop the documents it flags.

    Null or empty text is scored with the model's prior. Duplicate rows are all kept or all dropped.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and remove failing lines from the rest.

    Null or empty text is dropped as too short. Duplicate rows are evaluated independently.
    """
    return quality.filter_and_clean_documents(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster connected by 80% Jaccard similarity of 5-word shingles.

    Documents with null text or no words are all kept. Duplicate rows are reduced to one, and null
    ids sort last.
    """
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(shingle_words=5, threshold=0.8)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, keeping its id, to match the source weights.

    A null source is treated as a regular source. Null or empty text is never sampled, and rows with
    the same source and id are sampled the same number of times.
    """
    return mixing.mix_sources(docs, mixing.cyclic_weights(queries.SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each document copy, with its token ids and sequence position.

    Null or empty text yields one piece containing only the end token. Duplicate rows are all packed.
    """
    return packing.assign_sequences(queries.build_training_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", clean_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
