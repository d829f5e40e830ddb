from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.samples import (
    frame,
    edge_case_texts,
    with_conflicting_columns,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(spark: SparkSession, tmp_path_factory) -> str:
    """Write a corpus of edge-case texts and URLs with unique ids and return its directory."""
    sources = [None, "", "b", "B", "é"]
    documents = [
        (i * 7 - 9, text, None, sources[i % 5])
        for i, text in enumerate(edge_case_texts())
    ]
    urls = """
        no-scheme.net/en/ :// HTTP://WWW.Example.NET/en/a?x=/de/#y http://example.net
        http://example.net/EN/ http://badexample.net/en/ http://net/ http://planet/
        http://a.example.com/de/x://y.org/fr/ http://É.ORG/fr/ http://x.org?/fr/ http://x.net:80/
    """.split()
    pages = [(i, url, None) for i, url in enumerate([None, "", *urls])]
    labels = [(-9, None, None), (-2, 1, 1), (5, 0, 0), (12345, 1, 1)]
    return write_corpus(tmp_path_factory.mktemp("odd"), documents, pages, labels)


@pytest.fixture(scope="session")
def empty_corpus(spark: SparkSession, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("nothing"))


@pytest.fixture(scope="session")
def unruly_rows() -> list[tuple]:
    """Return the edge-case texts as rows, plus a duplicate row, a duplicate id and null ids."""
    rows = list(enumerate(edge_case_texts()))
    return [
        *rows,
        rows[11],
        (5, "another text under a used id"),
        (None, "no id"),
        (None, None),
    ]


@pytest.fixture
def unruly(spark: SparkSession, unruly_rows) -> DataFrame:
    return with_conflicting_columns(frame(spark, unruly_rows))
