"""Incremental secret scanning over a corpus's version history.

Each document version is identified by the SHA-256 of its text, called its *blob*. Scan state is
tracked in a ledger, a `Store` with three tables:

    blob_path      every (path, blob) pair and the run that first recorded it
    blob_scan      the rule versions applied to each blob
    blob_finding   the spans matched by those rules

A run scans only the (blob, rule version) pairs missing from the ledger, so duplicated, moved and
reverted documents are not rescanned, and changing a rule reruns only that rule. Findings are then
joined back to every path. Each run is one atomic commit, so a failure leaves the ledger unchanged.
The ledger stores offsets rather than text, so it never contains the secrets themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    element_at,
    flatten,
    inline,
    isnull,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from roadledger.llm.chunks import iter_chunks_with_ids, prepare_workers
from roadledger.llm.secret_rules import RULES, Rule, find_secrets
from roadledger.runtime.scratch import (
    materialize,
    materialize_with_count,
    scratch_scope,
)
from roadledger.sources.store import Append, Changes, Store

PATHS = "blob_path"
SCANS = "blob_scan"
FINDINGS = "blob_finding"

_SCANS_SCHEMA = "blob binary, rules array<string>"
_FINDINGS_SCHEMA = "blob binary, rule string, start long, end long"
_SCAN_RESULT_SCHEMA = """
    blob binary, missing array<string>, found array<struct<rule: string, start: long, end: long>>
"""
_FINDINGS_ARROW_TYPE = pa.list_(
    pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def content_hash(text: Column) -> Column:
    """Return the binary SHA-256 digest of `text`, treating null as an empty string."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def scan_versions(
    versions: DataFrame,
    ledger: Store,
    path_cols: Sequence[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Scan document versions, update the ledger and return each row's `path`, `blob` and `spans`.

    A span has a `kind`, a `start` and an exclusive `end`, as code point offsets into the full `text`.
    Spans are sorted by start, then by rule order. Null or empty text has no spans. Duplicate rows are
    preserved, paths may contain nulls, other columns are ignored, and empty input produces empty
    output. A task holds one bounded chunk of texts, or one oversized text, in memory at a time.

    Args:
        path_cols: The columns that identify a version's location, such as a file and a revision.
            They are returned as one struct and must be the same for every run on a ledger.
    """
    path_struct = struct(*path_cols).alias("path")
    texts = versions.select(
        path_struct, content_hash(col("text")).alias("blob"), "text"
    )
    blob_paths = materialize(texts.drop("text"))
    with scratch_scope():
        if changes := _build_path_changes(blob_paths, ledger) | _scan_pending_blobs(
            texts, blob_paths, ledger, rules
        ):
            ledger.commit(changes)
    return _with_spans(blob_paths, ledger, rules)


def read_scan_history(ledger: Store, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return every recorded `path` and `blob`, with `first_run`, `spans` and `unscanned`.

    Includes versions that were later edited or deleted, since their secrets were still exposed.
    `unscanned` lists the kinds whose rules are newer than the last run that included the text.
    """
    history = ledger.read(PATHS).join(
        materialize(_get_applied_rules(ledger)), "blob", "left"
    )
    missing_kinds = (
        when(~array_contains("applied", rule.version), rule.kind) for rule in rules
    )
    unscanned = array_compact(array(*missing_kinds)).alias("unscanned")
    return _with_spans(
        history.select("path", "blob", "first_run", unscanned), ledger, rules
    )


def _build_path_changes(blob_paths: DataFrame, ledger: Store) -> Changes:
    existing = ledger.read_or_empty(PATHS, blob_paths.schema)
    new_paths, n_new = materialize_with_count(
        blob_paths.distinct().join(existing, ["path", "blob"], "left_anti")
    )
    run_id = lit(ledger.version + 1).cast("long")
    return (
        {PATHS: Append(new_paths.withColumn("first_run", run_id))}
        if n_new or PATHS not in ledger
        else {}
    )


def _scan_pending_blobs(
    texts: DataFrame, blob_paths: DataFrame, ledger: Store, rules: Sequence[Rule]
) -> Changes:
    """Scan each blob that has unapplied rules, reading its text from one representative path.

    The join key includes both blob and path, which avoids skew even if a third of the texts are
    identical. If the pending set is small, Spark auto-broadcasts it and no text is shuffled.
    """
    rules_by_version = {rule.version: rule for rule in rules}
    current_versions = lit(list(rules_by_version)).cast("array<string>")
    path_hash = xxhash64("path")
    # Null for a blob that has never been scanned, meaning that all rules are missing.
    missing_versions = array_except(current_versions, "applied").alias("missing")
    pending, n_pending = materialize_with_count(
        blob_paths.groupBy("blob")
        .agg(F.min(path_hash).alias("holder"))
        .join(_get_applied_rules(ledger), "blob", "left")
        .select("blob", "holder", missing_versions)
        .where(isnull("missing") | (size("missing") > 0))
    )
    if not (n_pending and rules):
        return {}

    prepare_workers(texts.sparkSession)
    scanned = materialize(
        texts.withColumn("holder", path_hash)
        .join(pending, ["blob", "holder"])
        .select(struct("blob", "missing"), "text")
        .mapInArrow(partial(_scan, rules=rules_by_version), _SCAN_RESULT_SCHEMA)
        .dropDuplicates(["blob"])
    )
    return {
        SCANS: Append(
            scanned.select("blob", coalesce("missing", current_versions).alias("rules"))
        ),
        FINDINGS: Append(scanned.select("blob", inline("found"))),
    }


def _scan(
    batches: Iterator[pa.RecordBatch], rules: dict[str, Rule]
) -> Iterator[pa.RecordBatch]:
    for requests, texts in iter_chunks_with_ids(batches):
        blobs, missing_versions = requests.flatten()
        indices_by_versions = defaultdict(list)
        findings = [[] for _ in range(len(texts))]
        for row_index, versions in enumerate(missing_versions.to_pylist()):
            indices_by_versions[tuple(versions or rules)].append(row_index)
        for versions, row_indices in indices_by_versions.items():
            pending_rules = [rules[version] for version in versions]
            for text_index, *span in find_secrets(
                texts.take(row_indices), pending_rules
            ):
                findings[row_indices[text_index]].append(tuple(span))
        spans = pa.array(findings, _FINDINGS_ARROW_TYPE)
        yield pa.record_batch(
            {"blob": blobs, "missing": missing_versions, "found": spans}
        )


def _get_applied_rules(ledger: Store) -> DataFrame:
    scans = ledger.read_or_empty(SCANS, _SCANS_SCHEMA).groupBy("blob")
    return scans.agg(flatten(collect_list("rules")).alias("applied"))


def _with_spans(
    blob_paths: DataFrame, ledger: Store, rules: Sequence[Rule]
) -> DataFrame:
    """Add the `spans` matched by `rules` in each row's blob, ignoring other rule versions."""
    versions = lit([rule.version for rule in rules]).cast("array<string>")
    kinds = lit([rule.kind for rule in rules]).cast("array<string>")

    def resolve_span_kind(span: Column) -> Column:
        kind = element_at(kinds, span["rank"]).alias("kind")
        return struct(kind, span["start"].alias("start"), span["end"].alias("end"))

    sorted_spans = sort_array(collect_list(struct("start", "rank", "end")))
    # Materialize to a plain table so Spark's skew join handling can split blobs with many paths.
    findings = materialize(
        ledger.read_or_empty(FINDINGS, _FINDINGS_SCHEMA)
        .withColumn("rank", array_position(versions, col("rule")).cast("int"))
        .where(col("rank") > 0)
        .groupBy("blob")
        .agg(transform(sorted_spans, resolve_span_kind).alias("spans"))
    )
    spans = coalesce("spans", array()).alias("spans")
    return blob_paths.join(findings, "blob", "left").select(*blob_paths.columns, spans)
