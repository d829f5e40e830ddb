"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

A phrase is split in two at each word boundary, and its count is compared with the count expected if
the two parts were independent. Its score is the minimum over all splits. All counts are exact and
come from the corpus's count transducers (see `phrase_counts`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from roadledger.llm.phrase_counts import PhraseCounts, count_phrases
from roadledger.operators.ordered import OrderedGroups, row_number
from roadledger.runtime.scratch import materialize


def mine_collocations(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    absorbing_percent: int = 100,
) -> DataFrame:
    """Score phrases of 2 to `max_words` words that occur at least `min_count` times in a language.

    Returns `lang`, `phrase`, the phrase count `a`, the left and right counts `l` and `r` of its
    lowest-scoring split, the language's total word count `n`, and `score`, the exact floor of
    1000 * a * n / (l * r). Ties go to the earliest split. Nulls, duplicate rows, long texts, extra
    columns and empty tables are handled as in `count_phrases`.

    Args:
        absorbing_percent: Drop a phrase if a longer candidate contains it and has at least this
            percentage of its count.
    """
    return score_phrases(count_phrases(docs, max_words, min_count), absorbing_percent)


def score_phrases(counts: PhraseCounts, absorbing_percent: int = 100) -> DataFrame:
    """Score phrases from precomputed counts. See `mine_collocations`."""
    phrases = materialize(counts.phrases().withColumnRenamed("occurrences", "a"))
    totals = phrases.where(col("n_words") == 0).select("lang", col("a").alias("n"))
    candidates = _drop_subsumed_phrases(
        phrases.where(col("n_words") >= 2), absorbing_percent
    )

    splits = candidates.withColumn("k", explode(sequence(lit(1), col("n_words") - 1)))
    sides = array(_slice_phrase("k"), _slice_phrase("k - n_words"))
    parts = splits.select(
        "lang", "phrase", "a", "k", posexplode(sides).alias("side", "part")
    )
    side_counts = (
        F.max(when(col("side") == side, col("occurrences"))) for side in (0, 1)
    )
    split_counts = (
        counts.look_up(parts, "part")
        .groupBy("lang", "phrase", "a", "k")
        .agg(*(count.alias(name) for count, name in zip(side_counts, "lr")))
    )
    score = call_function(
        "div", 1000 * _exact_product("a", "n"), _exact_product("l", "r")
    ).alias("score")
    return (
        materialize(split_counts)
        .join(totals, "lang")
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(struct(score, "k", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def get_top_collocations(collocations: DataFrame, per_language: int) -> DataFrame:
    """Return each language's top collocations with their `rank` by score, count, then phrase."""
    keyed = materialize(
        collocations.withColumns({"_weak": -col("score"), "_rare": -col("a")})
    )
    by_language = OrderedGroups.of(keyed, ["lang"], ["_weak", "_rare", "phrase"])
    top_ranked = by_language.annotate(rank=row_number()).rows.where(
        col("rank") <= per_language
    )
    return top_ranked.select("lang", "rank", *collocations.drop("lang").columns)


def _drop_subsumed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop phrases contained in a longer candidate with at least `percent`% of their count.

    The most frequent containing phrase is a one-word extension, so only those are checked.
    """
    subphrases = array(_slice_phrase("n_words - 1"), _slice_phrase("1 - n_words"))
    extension_counts = (
        candidates.where(col("n_words") > 2)
        .select("lang", explode(subphrases).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("around"))
    )
    not_subsumed = isnull("around") | (100 * col("around") < percent * col("a"))
    return candidates.join(extension_counts, ["lang", "phrase"], "left").where(
        not_subsumed
    )


def _slice_phrase(count_expr: str) -> Column:
    """Return the first `count_expr` words of `phrase`, or the last if the count is negative."""
    return expr(f"substring_index(phrase, ' ', {count_expr})")


def _exact_product(left_col: str, right_col: str) -> Column:
    """Multiply two columns as decimals, so the product stays exact beyond 64 bits."""
    return col(left_col).cast("decimal(19, 0)") * col(right_col).cast("decimal(19, 0)")
