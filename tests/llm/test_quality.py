"""Tests for line-level cleaning and quality filtering. The low-quality lines are synthetic."""

import random
from collections import Counter

import pytest
import regex

from roadledger.llm import quality
from roadledger.llm.corpus import read_documents, read_labels
from roadledger.llm.quality import evaluate_quality, filter_and_clean_documents
from tests.compare import assert_rows_equal, get_query_plan, rows_of
from tests.llm.samples import frame, edge_case_texts, prose, split_words

GOOD_TEXT = prose(random.Random(0), 96)

FAILING_LINES = {
    "n_punctuation_lines": [
        "a fragment with no end",
        "BUY!! NOW!! CHEAP!!",
        "win$$$ big### now.",
    ],
    "n_navigation_lines": [
        "Home | News | Local sport | Weather.",
        "Shop > Shoes > Red",
        "Read more…",
    ],
    "n_boilerplate_lines": [
        "All Rights Reserved.",
        "This site uses cookies.",
        GOOD_TEXT.split("\n")[0],
    ],
}


@pytest.mark.parametrize("rule", FAILING_LINES)
def test_removes_failing_line_and_keeps_document(spark, rule):
    docs = frame(
        spark,
        enumerate(f"{GOOD_TEXT}\n\n{line}\nThe end." for line in FAILING_LINES[rule]),
    )
    report_df = evaluate_quality(docs).select(rule, "kept", "clean_text")
    assert rows_of(report_df) == [(1, True, f"{GOOD_TEXT}\n\nThe end.")] * 3


def test_drops_document_when_more_than_half_is_removed(spark):
    n_chars = len("".join(split_words(GOOD_TEXT)))
    docs = frame(
        spark,
        [
            (1, f"{GOOD_TEXT}\n{'x' * n_chars}"),
            (2, f"{GOOD_TEXT}\n{'x' * (n_chars + 1)}"),
        ],
    )
    assert rows_of(filter_and_clean_documents(docs).select("doc_id", "text")) == [
        (1, GOOD_TEXT)
    ]


def test_keeps_long_line_containing_boilerplate_phrase(spark):
    text = GOOD_TEXT.replace("\n", " ") + " They changed the privacy policy."
    assert rows_of(
        filter_and_clean_documents(frame(spark, [(1, text)])).select("text")
    ) == [(text,)]


def test_filter_decisions_match_quality_labels(spark, medium_dir):
    report_df = evaluate_quality(read_documents(spark, medium_dir)).where(
        "n_words >= 50"
    )
    pairs = rows_of(
        report_df.join(read_labels(spark, medium_dir), "doc_id").select(
            "kept", "quality"
        )
    )
    assert sum(is_kept == label for is_kept, label in pairs) >= 0.99 * len(pairs)


def test_edge_case_rows_are_evaluated_independently(unruly, unruly_rows):
    report_df = evaluate_quality(unruly).select("doc_id", "n_words", "_fields")
    assert_rows_equal(
        report_df,
        [(doc_id, len(split_words(text)), "clash") for doc_id, text in unruly_rows],
    )
    cleaned_df = filter_and_clean_documents(unruly)
    assert (
        cleaned_df.columns == unruly.columns
        and get_query_plan(cleaned_df).count("ArrowEvalPython") == 1
    )
    assert_rows_equal(
        cleaned_df.select("doc_id", "kept"),
        [(i, "clash") for i in (11, 11, 12, 13, 14)],
    )


def line_fails(line):
    n_words = len(split_words(line))
    n_separators = len(regex.findall(quality.MENU_SEPARATOR_PATTERN, line))
    return bool(
        not regex.search(quality.SENTENCE_END_PATTERN, line)
        or sum(map(line.count, "#*$%&|<>")) > n_words / 2
        or len(regex.findall("[!?]{2,}", line)) > n_words / 4
        or n_separators >= 2
        and n_words - n_separators <= 4 * (n_separators + 1)
        or n_words <= 4
        and regex.search(quality.MENU_LINE_PATTERN, line)
        or n_words <= 30
        and regex.search(quality.NOTICE_PATTERN, line)
    )


def reference_report(text):
    words = split_words(text)
    clean_lines = []
    seen_lines = set()
    n_dup_lines = 0
    n_removed_chars = 0
    for line in text.split("\n"):
        if split_words(line) and (line in seen_lines or line_fails(line)):
            n_dup_lines += line in seen_lines
            n_removed_chars += len("".join(split_words(line)))
        else:
            clean_lines.append(line)
        seen_lines.add(line)
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_chars = len("".join(words))
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    metrics = (
        len(words),
        n_chars,
        sum(map(text.count, "#*$%&|<>")),
        n_dup_lines,
        len(repeated_positions),
    )
    return (
        *metrics,
        failed,
        not failed and 2 * n_removed_chars <= n_chars,
        "\n".join(clean_lines),
    )


def test_reports_match_reference_implementation(spark):
    rng = random.Random(2)
    failing_lines = [line for lines in FAILING_LINES.values() for line in lines]
    lines = [
        *failing_lines,
        "",
        " ",
        *(prose(rng, rng.randint(1, 24)) for _ in range(25)),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(1, 25))) for _ in range(300)]
    texts += edge_case_texts()
    report_df = evaluate_quality(
        frame(spark, enumerate(texts)).select("doc_id", "text")
    ).drop("text")
    expected = [
        (doc_id, *reference_report(text or "")) for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(report_df.select(*report_df.columns[:8], "clean_text"), expected)
