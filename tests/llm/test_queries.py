"""Tests for the corpus jobs: parity with reference SQL, empty inputs and query plans."""

import re
import zlib

import pyarrow as pa
import pytest

from roadledger.llm import queries, queries_sql
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect,
    get_query_plan,
    rows_of,
    fetch_sql_rows,
)

CORPUS_FIXTURES = ["medium_dir", "odd_corpus"]

JOBS = [
    queries.page_texts,
    queries.quality_report,
    queries.language_scores,
    queries.stored_tokens,
    queries.duplicate_groups,
    queries.toxicity_scores,
    queries.source_mix,
    queries.url_verdicts,
    queries.fingerprints,
    queries.packing_plan,
    queries.manifest_audit,
    queries.top_collocations,
    queries.secret_report,
]


@pytest.mark.parametrize("job", JOBS)
def test_empty_tables_return_no_rows(spark, empty_corpus, job):
    assert rows_of(job(spark, empty_corpus)) == []


@pytest.mark.parametrize("folder", CORPUS_FIXTURES)
def test_text_statistics_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    report_df = queries.quality_report(spark, folder)
    assert_matches_sql(
        report_df.select(report_df.columns[:7]), folder, queries_sql.TEXT_STATISTICS
    )


@pytest.mark.parametrize("folder", CORPUS_FIXTURES)
def test_unigram_scores_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    doc_ids = [
        doc_id for (doc_id,) in fetch_sql_rows(folder, "SELECT doc_id FROM documents")
    ]
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in doc_ids]
    with connect(folder) as connection:
        connection.register(
            "folds", pa.table({"doc_id": doc_ids, "held_out": held_out})
        )
        expected = connection.sql(queries_sql.UNIGRAM_SCORES).fetchall()
    assert_rows_equal(
        queries.language_scores(spark, folder).drop("score", "bits_per_byte"), expected
    )


@pytest.mark.parametrize("folder", CORPUS_FIXTURES)
def test_listed_url_rules_match_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    verdicts_df = queries.url_verdicts(spark, folder)
    assert_matches_sql(
        verdicts_df.select(verdicts_df.columns[:4]),
        folder,
        queries_sql.LISTED_URL_RULES,
    )
    listed_verdicts = {(rule.name, rule.verdict) for rule in queries.URL_LIST}
    actual = set(rows_of(verdicts_df.select("rule", "verdict")))
    assert actual <= listed_verdicts | {(None, "allow"), (None, "block")}


@pytest.mark.parametrize("job", [queries.source_mix, queries.fingerprints])
def test_native_jobs_use_no_python_operators(spark, small_dir, job):
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian",
        get_query_plan(job(spark, small_dir)),
    )


@pytest.mark.parametrize("job", [queries.quality_report, queries.toxicity_scores])
def test_scoring_jobs_do_not_shuffle(spark, small_dir, job):
    plan = get_query_plan(job(spark, small_dir))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
