"""Jobs that run the operators on the full tables in a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from roadledger.llm import (
    collocations,
    context_mixing,
    extraction,
    ftrl,
    jaccard,
    merkle,
    mixing,
    packing,
    quality,
    secret_ledger,
    sketches,
    token_store,
    toxicity,
    unigram,
    url_rules,
)
from roadledger.llm.corpus import in_fold, read_documents, read_labels, read_pages
from roadledger.llm.secret_rules import BASE_RULES
from roadledger.llm.tokenizing import resolve_tokenizer_path
from roadledger.llm.url_rules import ALLOW, BLOCK, ListedRule
from roadledger.runtime.scratch import materialize, create_scratch_folder
from roadledger.sources.tables import open_output_store

SOURCE_WEIGHTS = (5, 2, 1)

URL_LIST = (
    ListedRule(BLOCK, "net", "/"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)

# (held-out fold, number of folds) for each model.
LANGUAGE_HOLDOUT = (2, 7)
TOXICITY_HOLDOUT = (1, 3)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_pages(spark, data_dir)
    extracted = extraction.extract_text(pages, extraction.infer_wrappers(pages))
    return extracted.select("page_id", "url", "text", "n_chars")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality filter result and the underlying metrics."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return quality.evaluate_quality(docs).drop("text", "clean_text")


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a context-mixing model and a unigram baseline."""
    held_out = in_fold(*LANGUAGE_HOLDOUT)
    docs = read_documents(spark, data_dir).select(
        "doc_id", held_out.alias("held_out"), "text"
    )
    train_docs = docs.where(~col("held_out"))
    model_scores = context_mixing.score_texts(
        docs, context_mixing.train_model(train_docs)
    )
    hashed_docs = docs.withColumn("digest", context_mixing.text_digest(col("text")))
    baseline_scores = unigram.score_documents(
        hashed_docs, unigram.count_tokens(train_docs)
    )
    joined = baseline_scores.join(model_scores, "digest", "left")
    count_cols = ["n_tokens", "n_known", "train_tokens"]
    return joined.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "bits_per_byte"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read them back and summarize each one."""
    store_dir = output_dir or create_scratch_folder(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizers)
    token_store.write_tokens(
        read_documents(spark, data_dir), store_dir, tokenizer_path, end_id=2
    )
    return token_store.read_tokens(spark, store_dir).select(
        "doc_id",
        "start",
        expr("octet_length(ids) DIV 4").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over 4-word shingles."""
    config = jaccard.SimilarityConfig(shingle_words=4, threshold=0.85)
    return jaccard.find_components(read_documents(spark, data_dir), config)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_documents(spark, data_dir)
    scored = toxicity.score_documents(docs, train_toxicity_model(docs, data_dir))
    held_out = in_fold(*TOXICITY_HOLDOUT).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def train_toxicity_model(docs: DataFrame, data_dir: str) -> ftrl.SparseModel:
    """Train a classifier on `docs` using the labels in `data_dir`, excluding the held-out fold."""
    labels = read_labels(docs.sparkSession, data_dir).where(~in_fold(*TOXICITY_HOLDOUT))
    return toxicity.train_classifier(docs, labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a data mixture the size of the corpus."""
    sizes = mixing.with_word_counts(read_documents(spark, data_dir)).select(
        "doc_id", "source", "size"
    )
    mix_plan = mixing.plan_mix_from_sizes(
        materialize(sizes), mixing.cyclic_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL, using the allow/block list results as labels for rule mining."""
    pages = read_pages(spark, data_dir).select("page_id", "url")
    mined_rules = url_rules.mine_rules(
        url_rules.apply_listed_rules(pages, URL_LIST), min_sites=2
    )
    return url_rules.classify_urls(pages, URL_LIST, mined_rules).drop("url")


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's threshold-scaled sketch."""
    return sketches.with_sketches(read_documents(spark, data_dir)).select(
        "doc_id", "sketch"
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each piece's training sequence and offset, with a checksum instead of its token IDs."""
    pieces = build_training_pieces(read_documents(spark, data_dir), tokenizers)
    return packing.assign_sequences(pieces.drop("ids"))


def build_training_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize and split documents into pieces for packing, with their `ids` and `ids_crc32`."""
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path("word_bpe_49k.json", tokenizers), end_id=1
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def manifest_audit(
    spark: SparkSession,
    data_dir: str,
    presented: DataFrame | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the documents' Merkle manifest and verify them (or a `presented` copy) against it."""
    docs = read_documents(spark, data_dir)
    manifest = merkle.write_manifest(
        docs, output_dir or create_scratch_folder(spark, "manifest")
    )
    results = merkle.verify_documents(
        docs if presented is None else presented, manifest
    )
    proof_digest = merkle.proof_digest(col("proof")).alias("proof_sha256")
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language (2-5 words, at least 100 occurrences)."""
    candidates = collocations.mine_collocations(read_documents(spark, data_dir))
    return collocations.get_top_collocations(candidates, per_language=2000)


def secret_report(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Report the secrets in each document, scanning incrementally if given an existing ledger.

    `spans` lists all findings. The counts and the digest cover only the base rules.
    """
    docs = read_documents(spark, data_dir)
    ledger = open_output_store(spark, ledger_dir)
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(items, ",")

    return secret_ledger.scan_versions(docs, ledger).select(
        "path.doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
