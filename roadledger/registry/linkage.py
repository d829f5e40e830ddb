"""Record linkage: find records that describe the same person, without pairwise comparison.

Records are linked when they share a key. A key combines several match fields with a name variant
and is weighted by the surprisal, in bits, of a chance match: rare values weigh a lot, while a
placeholder or the address of an apartment building weighs little (Fellegi and Sunter, "A theory for
record linkage", 1969). Common values are never excluded. They just need more supporting evidence,
and the threshold rises as the registry grows.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    create_map,
    explode,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    log2,
    md5,
    replace,
    right,
    sequence,
    sort_array,
    split,
    struct,
    unhex,
    when,
)

from roadledger.functions.text import ascii_lower, remove_char_at
from roadledger.operators.components import cluster_by_shared_keys
from roadledger.operators.skew import SALT_COL, Salting, salted_join
from roadledger.runtime.scratch import materialize

MATCH_FIELDS = ("birth_number", "birth_date", "email", "address")

# Weight of a value found in at most two records, based on the field's typical cardinality.
_MAX_EVIDENCE_BITS = {
    "given": 9,
    "family": 11,
    "birth_number": 24,
    "birth_date": 14,
    "email": 30,
    "address": 22,
}

# Penalty for a name match that allows one typo, relative to an exact match.
_TYPO_PENALTY_BITS = 3

# Few people have three birth numbers or birth dates, so a key is penalized for each beyond two.
_EXTRA_IDENTITY_BITS = 3

# A birth number contains the birth date, so the two are never counted together.
_BLOCKING_KEYS_WITH_NAME = [
    fields
    for size in (1, 2, 3)
    for fields in combinations(MATCH_FIELDS, size)
    if not {"birth_number", "birth_date"} <= set(fields)
]
_BLOCKING_KEYS_WITHOUT_NAME = [("birth_number", "email"), ("birth_date", "email")]


def cluster_deterministic_matches(person_df: DataFrame) -> DataFrame:
    """Cluster people who match on id (ignoring slashes) or on birth date and email.

    Returns (`person_id`, `component`) for each matched person.
    """
    match_keys = array(
        concat(lit("id "), replace("person_id", lit("/"))),
        concat_ws(" ", "birth_date", ascii_lower(col("email"))),
    )
    keys_df = person_df.select("person_id", explode(match_keys).alias("mark"))
    return cluster_by_shared_keys(keys_df, "person_id", "mark")


def build_linkage_keys(records_df: DataFrame, min_evidence: float) -> DataFrame:
    """Return (`record_id`, `key`) for shared keys that are unlikely to match by chance.

    The input must have `given`, `family` and the `MATCH_FIELDS` as cleaned strings. Names match if
    one part is equal and the other is equal after deleting at most one letter from each side, which
    covers a substitution, deletion, insertion or transposition. Birth day and month may be swapped.
    """
    threshold = min_evidence + math.log2(max(records_df.count(), 1))
    blocks_df = materialize(
        _build_blocks(_add_evidence_bits(records_df)).where(col("bits") >= threshold)
    )
    keys_df = materialize(_build_candidate_keys(blocks_df))

    identity_count = greatest(count_distinct("number"), count_distinct("born"), lit(2))
    evidence = F.min("bits") - _EXTRA_IDENTITY_BITS * (identity_count - 2)
    scored_df = keys_df.groupBy("key").agg(
        evidence.alias("evidence"), count("*").alias("holders")
    )
    strong_keys_df = scored_df.where(
        (col("evidence") >= threshold) & (col("holders") > 1)
    )
    return materialize(
        salted_join(
            keys_df.select("record_id", "key"), strong_keys_df, "key", "left_semi"
        )
    )


def _build_candidate_keys(blocks_df: DataFrame) -> DataFrame:
    """Build keys from each block's name variants, dropping those that cannot add a link.

    Keys are shared only within a block, so the task processing a block drops single-record keys
    before they are stored or shuffled. If all names in a block are equal, every variant links the
    same records and only one is needed. Skewed blocks are salted and keep every key.
    """
    salting = Salting.of(blocks_df, "block")
    is_salted = lit(False) if salting.hot is None else col(SALT_COL) > 0

    def may_differ(column: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*salting.columns, *partition_cols)
        return is_salted | (F.min(column).over(window) != F.max(column).over(window))

    flags = {"crowded": may_differ("record_id"), "varied": may_differ("similar")}
    candidates_df = salting.spread(blocks_df).withColumns(flags).where("crowded")
    max_position = when(col("varied"), length("similar")).otherwise(0)
    variants_df = candidates_df.withColumn(
        "left_out", explode(sequence(lit(0), max_position))
    )
    name_variant = remove_char_at(col("similar"), col("left_out")).cast("binary")
    keys_df = variants_df.withColumn("key", _digest(concat("block", name_variant)))
    shared_keys_df = keys_df.withColumn("shared", may_differ("record_id", "key")).where(
        "shared"
    )
    return shared_keys_df.select("record_id", "key", "bits", "number", "born")


def _digest(value: Column | str) -> Column:
    """Return a 16-byte MD5 digest, which keeps keys small even for very long names."""
    return unhex(md5(value))


def _add_evidence_bits(records_df: DataFrame) -> DataFrame:
    """Add a `worth` struct with the weight in bits of each name part and shared match field."""
    month_and_day = sort_array(split(right("birth_date", lit(5)), "-"))
    normalized_date = concat(left("birth_date", lit(4)), array_join(month_and_day, ""))
    records_df = records_df.withColumn("birth_date", normalized_date)
    values_df = records_df.unpivot(
        "record_id", list(_MAX_EVIDENCE_BITS), "kind", "value"
    ).dropna()
    frequencies_df = materialize(values_df.groupBy("kind", "value").count())

    max_bits = create_map(
        *(lit(part) for entry in _MAX_EVIDENCE_BITS.items() for part in entry)
    )
    surprisal = -log2((col("count") - 2) / max(records_df.count(), 1))
    field_weights = [
        F.max(when(col("kind") == k, col("bits"))).alias(k) for k in _MAX_EVIDENCE_BITS
    ]
    weights_df = (
        values_df.join(frequencies_df, ["kind", "value"])
        .where((col("count") > 1) | ~col("kind").isin(*MATCH_FIELDS))
        .withColumn("bits", least(surprisal, max_bits[col("kind")]))
        .groupBy("record_id")
        .agg(struct(*field_weights).alias("worth"))
    )
    return records_df.join(weights_df, "record_id")


def _build_blocks(records_df: DataFrame) -> DataFrame:
    """Return one row per record and applicable blocking rule.

    Each row has a hash of the exact-match values (`block`), the name part to fuzzy-match
    (`similar`) and the match weight (`bits`).
    """

    def build_block_struct(
        exact_fields: tuple[str, ...], fuzzy_field: str | None
    ) -> Column:
        key_parts = [
            part for field in exact_fields for part in (lit(f" {field} "), col(field))
        ]
        bits = sum(col("worth")[field] for field in exact_fields)
        if fuzzy_field:
            bits += greatest(col("worth")[fuzzy_field] - _TYPO_PENALTY_BITS, lit(0))
        fuzzy_name = col(fuzzy_field) if fuzzy_field else lit("")
        return struct(
            concat(*key_parts).alias("block"),
            fuzzy_name.alias("similar"),
            bits.alias("bits"),
        )

    blocks = [
        build_block_struct(fields, None) for fields in _BLOCKING_KEYS_WITHOUT_NAME
    ]
    for fields in _BLOCKING_KEYS_WITH_NAME:
        blocks += [
            build_block_struct(("given", *fields), "family"),
            build_block_struct(("family", *fields), "given"),
        ]
    identity_cols = [
        coalesce("birth_number", "record_id").alias("number"),
        col("birth_date").alias("born"),
    ]
    candidates_df = records_df.select(
        "record_id", *identity_cols, inline(array(*blocks))
    )
    complete_df = candidates_df.dropna(subset=["block", "similar", "bits"])
    return complete_df.withColumn("block", _digest("block"))
