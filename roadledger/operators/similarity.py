"""Fuzzy join on strings that differ in at most one character."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, length, lit, sequence

from roadledger.functions.text import remove_char_at


def one_substitution_join(
    left: DataFrame, right: DataFrame, left_col: str, right_col: str
) -> DataFrame:
    """Join on non-empty, equal-length strings with a Hamming distance of at most 1.

    The result has the columns of both sides and `distance`, 0 or 1. Matching strings are equal once
    the differing position is removed, so an equi-join finds every pair with no false positives.
    """
    distance = (col(left_col) != col(right_col)).cast("int")
    pairs = _explode_masked_variants(left, left_col).join(
        _explode_masked_variants(right, right_col), ["_position", "_rest"]
    )
    # Identical strings match at every position, so deduplicate by keeping only the first.
    deduplicated = pairs.where((distance == 1) | (col("_position") == 1))
    return deduplicated.withColumn("distance", distance).drop("_position", "_rest")


def _explode_masked_variants(df: DataFrame, text_col: str) -> DataFrame:
    return (
        df.where(length(text_col) > 0)
        .withColumn("_position", explode(sequence(lit(1), length(text_col))))
        .withColumn("_rest", remove_char_at(col(text_col), col("_position")))
    )
