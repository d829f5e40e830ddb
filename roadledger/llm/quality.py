"""Quality filtering: remove lines that fail line-level rules, then apply document-level rules.

A good document with a menu or a licence notice loses only that line. A document that consists mostly
of such lines is rejected entirely, as the remaining text is rarely worth keeping.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadledger.llm.chunks import Columns, to_list_array, text_struct, with_text_columns
from roadledger.llm.corpus import unique_column_name
from roadledger.llm.words import Words, mix_bits, sum_by_group, window_hashes

# The patterns are in RE2 syntax.
SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?:;…؟।]["'”’»)\]]*(\s|$)|[。！？]"""
REPEATED_PUNCTUATION_PATTERN = r"[!?]{2,}"
MENU_SEPARATOR_PATTERN = r"\||\s[>/»›•·]\s"
MENU_LINE_PATTERN = (
    r"(?i)^[\s\pP]*(home|menu|search|next|previous|next page|previous page|read more|back to top"
    r"|skip to (main )?content|log in|sign in|sign up|contact us|about us)[\s\pP]*$"
)
NOTICE_PATTERN = (
    r"(?i)all rights reserved|©|copyright (\(c\)|\d{4})|licensed under|released under the"
    r"|spdx-license|terms of (use|service)|privacy policy|cookie policy|uses? cookies"
    r"|enable javascript|subscribe to our|click here|lorem ipsum"
)

_REPEAT_WINDOW = 3

_REPORT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, n_lines long, n_punctuation_lines long,
    n_navigation_lines long, n_boilerplate_lines long, lost_share double, clean_text string
"""


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules.

    Attributes:
        max_symbols_per_word: Punctuation rule: a line fails if it exceeds this ratio or has no
            sentence-ending punctuation.
        max_outcries_per_word: Punctuation rule: the equivalent limit for runs such as `!!` and `?!`.
        max_menu_item_words: Navigation rule: a line is a menu if separators split it into three or
            more items averaging at most this many words.
        max_notice_words: Boilerplate rule: longer lines are treated as prose even if they match a
            notice phrase. A duplicate of an earlier line is boilerplate at any length.
        max_lost_share: Maximum fraction of a document's word characters that cleaning may remove.
        min_words: Minimum word count of a document before cleaning.
        max_repeat_percent: Maximum percentage of words that may fall in repeated 3-word windows.
    """

    max_symbols_per_word: float = 0.5
    max_outcries_per_word: float = 0.25
    max_menu_item_words: int = 4
    max_notice_words: int = 30
    max_lost_share: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the cleaned text, a pass/fail flag and the underlying metrics, without a shuffle.

    Original text columns: `n_words`, `word_chars`, `n_symbols`, `n_dup_lines`, `n_repeat_words`,
    and `base_failed` (too short or repetitive). Cleaning columns: `n_lines` (non-blank lines), the
    failing line count per rule type, `lost_share`, and `clean_text`, which preserves blank lines.
    `kept` is true if the document passes the base checks and `lost_share` is within the limit.

    Null text is treated as empty: its metrics are 0 and it is rejected. Each row is evaluated
    independently and in full, regardless of length or duplicates. Empty input produces empty output.
    """
    return with_text_columns(docs, partial(_report, rules=rules), _REPORT_SCHEMA)


def filter_and_clean_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that pass the quality rules, with failing lines removed from `text`."""
    report_col = unique_column_name(docs, "_report")
    report = text_struct(
        docs.sparkSession, partial(_report, rules=rules), _REPORT_SCHEMA
    )
    passing_docs = docs.withColumn(report_col, report).where(col(report_col)["kept"])
    return passing_docs.withColumn("text", col(report_col)["clean_text"]).drop(
        report_col
    )


def _report(texts: pa.Array, rules: QualityRules) -> Columns:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    doc_indices = pc.list_parent_indices(lines_by_doc).to_numpy()
    words = Words.of(lines)
    line_words = sum_by_group(words.owners, None, len(lines))
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
    line_chars = sum_by_group(words.owners, word_lengths, len(lines))
    line_symbols = _count_matches(lines, SYMBOL_PATTERN)

    has_words = line_words > 0
    is_duplicate = has_words & _is_duplicate_line(lines, doc_indices)
    fails_punctuation = has_words & _fails_punctuation(
        lines, line_words, line_symbols, rules
    )
    is_navigation = has_words & _is_navigation(lines, line_words, rules)
    is_boilerplate = is_duplicate | _matches_pattern(
        lines, NOTICE_PATTERN, among=line_words <= rules.max_notice_words
    )
    is_removed = fails_punctuation | is_navigation | is_boilerplate

    def sum_by_doc(values: np.ndarray) -> np.ndarray:
        return sum_by_group(doc_indices, values, len(texts))

    n_words = sum_by_doc(line_words)
    word_chars = sum_by_doc(line_chars)
    in_repeated_window = _in_repeated_windows(words.ids, doc_indices[words.owners])
    n_repeat_words = sum_by_doc(
        sum_by_group(words.owners, in_repeated_window, len(lines))
    )
    too_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | too_repetitive
    removed_fraction = sum_by_doc(line_chars * is_removed) / np.maximum(word_chars, 1)
    clean_lines = to_list_array(lines.filter(~is_removed), sum_by_doc(~is_removed))
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": sum_by_doc(line_symbols),
        "n_dup_lines": sum_by_doc(is_duplicate),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (removed_fraction <= rules.max_lost_share),
        "n_lines": sum_by_doc(has_words),
        "n_punctuation_lines": sum_by_doc(fails_punctuation),
        "n_navigation_lines": sum_by_doc(is_navigation),
        "n_boilerplate_lines": sum_by_doc(is_boilerplate),
        "lost_share": removed_fraction,
        "clean_text": pc.binary_join(clean_lines, pa.scalar("\n", lines.type)),
    }


def _fails_punctuation(
    lines: pa.Array, n_words: np.ndarray, n_symbols: np.ndarray, rules: QualityRules
) -> np.ndarray:
    return (
        ~_matches_pattern(lines, SENTENCE_END_PATTERN, among=n_words > 0)
        | (n_symbols > rules.max_symbols_per_word * n_words)
        | (
            _count_matches(lines, REPEATED_PUNCTUATION_PATTERN)
            > rules.max_outcries_per_word * n_words
        )
    )


def _is_navigation(
    lines: pa.Array, n_words: np.ndarray, rules: QualityRules
) -> np.ndarray:
    n_separators = _count_matches(lines, MENU_SEPARATOR_PATTERN)
    has_short_items = n_words - n_separators <= rules.max_menu_item_words * (
        n_separators + 1
    )
    is_menu_item = _matches_pattern(
        lines, MENU_LINE_PATTERN, among=n_words <= rules.max_menu_item_words
    )
    return (n_separators >= 2) & has_short_items | is_menu_item


def _is_duplicate_line(lines: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    return pd.Index(
        doc_indices * len(lines) + lines.dictionary_encode().indices.to_numpy()
    ).duplicated()


def _in_repeated_windows(word_ids: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a window that occurs more than once in its document."""
    word_hashes = mix_bits((doc_indices << 32 | word_ids).astype(np.uint64))
    windows, starts = window_hashes(word_hashes, doc_indices, range(_REPEAT_WINDOW))
    repeated_starts = starts[pd.Index(windows).duplicated(keep=False)]
    is_covered = np.zeros(len(word_ids), bool)
    for offset in range(_REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return is_covered


def _count_matches(lines: pa.Array, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(lines, pattern).to_numpy()


def _matches_pattern(lines: pa.Array, pattern: str, among: np.ndarray) -> np.ndarray:
    is_match = np.zeros(len(lines), bool)
    is_match[among] = pc.match_substring_regex(lines.filter(among), pattern)
    return is_match
