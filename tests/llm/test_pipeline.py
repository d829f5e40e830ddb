"""Tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

import corpus_pipeline
from roadledger.llm.corpus import read_documents
from roadledger.runtime.scratch import materialize
from tests.compare import assert_rows_equal, rows_of, fetch_sql_rows


def test_every_stage_produces_expected_output(spark, medium_dir):
    results = [read_documents(spark, medium_dir)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], medium_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, non_toxic, cleaned, deduplicated, mixed, packed = map(rows_of, results)

    def retention_rate(rows, condition):
        doc_ids = {
            i
            for (i,) in fetch_sql_rows(
                medium_dir, f"SELECT doc_id FROM labels WHERE {condition}"
            )
        }
        return len(doc_ids & {row[0] for row in rows}) / len(doc_ids)

    assert (
        retention_rate(non_toxic, "toxic = 1") < 0.25
        and retention_rate(non_toxic, "toxic = 0") > 0.98
    )
    assert retention_rate(cleaned, "quality = 0") < 0.05
    assert retention_rate(cleaned, "quality = 1 AND toxic = 0") > 0.9
    assert all(len(text) == n_chars for _, text, _, _, n_chars in cleaned)
    assert set(deduplicated) < set(cleaned) and len(
        {row[1] for row in deduplicated}
    ) == len(deduplicated)
    assert set(mixed) < set(deduplicated) and 1 < max(Counter(mixed).values()) <= 3
    assert Counter(row[0] for row in packed if row[1] == 0) == Counter(
        row[0] for row in mixed
    )
    assert_rows_equal(corpus_pipeline.run(spark, medium_dir), packed)


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_every_stage_handles_edge_case_rows(spark, unruly, odd_corpus):
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, unruly, odd_corpus)
        assert 11 in {row[0] for row in rows_of(result)}
        assert (
            result.columns == unruly.columns or stage is corpus_pipeline.pack_sequences
        )
