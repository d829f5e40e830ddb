"""Tests for pairing each document with its successor, using a sorted list as the reference."""

import pytest

from roadledger.llm.pairing import sketch_with_next
from tests.compare import assert_rows_equal, get_query_plan, rows_of
from tests.llm.samples import frame, edge_case_texts, with_conflicting_columns


@pytest.mark.parametrize("count", [0, 1, 2, 400])
def test_pairs_each_row_with_its_successor(spark, count):
    edge_case_rows = [
        (2**63 - 1 - 2**60 * i, text) for i, text in enumerate(edge_case_texts())
    ]
    regular_rows = [(100 + 3 * i, f"text {i}") for i in range(400)]
    rows = [
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
        (7, "the same id"),
        *edge_case_rows,
        *regular_rows,
    ][:count]
    sorted_rows = sorted((i is None, -(i or 0), text or "", i) for i, text in rows)
    next_rows = sorted_rows[1:] + sorted_rows[:1]
    expected = [
        (row[3], row[2], next_row[2]) for row, next_row in zip(sorted_rows, next_rows)
    ]

    paired_df = sketch_with_next(with_conflicting_columns(frame(spark, rows)))
    assert get_query_plan(paired_df).count(
        "Exchange"
    ) <= 1 and "Python" not in get_query_plan(paired_df)
    actual = rows_of(paired_df)
    assert_rows_equal(
        [(doc_id, text, next_row["text"]) for doc_id, text, _, next_row in actual],
        expected,
    )
    sketches = {text: sketch for _, text, sketch, _ in actual}
    assert all(
        next_row["sketch"] == sketches[next_row["text"]] for *_, next_row in actual
    )
