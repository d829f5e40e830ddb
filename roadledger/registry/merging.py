"""Merge duplicate person records and remap the foreign keys that reference them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    isnull,
    when,
    zeroifnull,
)

from roadledger.operators.frames import union_all
from roadledger.operators.identity import assign_ids
from roadledger.operators.skew import salted_join
from roadledger.registry import ledger, penalties
from roadledger.registry.linkage import cluster_deterministic_matches
from roadledger.runtime.scratch import materialize
from roadledger.schema import BAN, BAN_CAUSE, FINE, PERSON, TABLES, Table
from roadledger.sources.store import Changes, Replace
from roadledger.sources.tables import DataFolder

# Audit tables: the removed person rows with their `survivor_id`, and one summary row per survivor.
REMOVED_TABLE = "merged_person"
SUMMARY_TABLE = "merge_summary"


def merge_people(source: DataFolder) -> Changes:
    """Return changes that merge each duplicate cluster into its lowest id across all six tables.

    Clusters come from `cluster_deterministic_matches`. The survivor's opening score is the sum of
    the members' scores, or null if any is null. Scores and automatic bans are recomputed, since
    fines that were split across ids now accumulate under one.
    """
    original = {table: source.read_entered(table.name) for table in TABLES}
    members_df = materialize(_get_cluster_members(original[PERSON]))
    id_map_df = members_df.where("person_id <> survivor_id").select(
        "person_id", "survivor_id"
    )
    merged = {
        table: _remap_foreign_keys(df, table, id_map_df)
        for table, df in original.items()
    }
    merged[FINE] = materialize(merged[FINE])
    merged[PERSON] = materialize(_build_survivor_records(original[PERSON], members_df))

    bans_df = materialize(ledger.automatic_bans(merged[PERSON], merged[FINE]))
    last_manual_id = original[BAN].agg(F.max(BAN.key)).first()[0] or 0
    numbered_bans_df = assign_ids(bans_df, FINE.key, {BAN.key: last_manual_id})
    merged[BAN] = merged[BAN].union(numbered_bans_df.select(BAN.columns))
    scores_df = materialize(
        penalties.build_initial_score_rows(merged[PERSON], merged[FINE])
    )
    return {table.name: Replace(df) for table, df in merged.items()} | {
        BAN_CAUSE.name: Replace(numbered_bans_df.select(BAN_CAUSE.columns)),
        penalties.SCORE_TABLE: Replace(scores_df),
        REMOVED_TABLE: Replace(original[PERSON].join(id_map_df, "person_id")),
        SUMMARY_TABLE: Replace(
            _build_merge_summary(original, members_df, scores_df, bans_df)
        ),
    }


def _get_cluster_members(person_df: DataFrame) -> DataFrame:
    """Return each cluster member with its `survivor_id` and `merged_score`."""
    members_df = materialize(
        cluster_deterministic_matches(person_df).join(
            person_df.select("person_id", "score"), "person_id"
        )
    )
    merged_score = when(count("score") == count("*"), F.sum("score")).alias(
        "merged_score"
    )
    clusters_df = members_df.groupBy("component").agg(
        F.min("person_id").alias("survivor_id"), merged_score
    )
    return salted_join(members_df, clusters_df, "component").drop("component", "score")


def _build_survivor_records(person_df: DataFrame, members_df: DataFrame) -> DataFrame:
    is_unmatched = isnull("survivor_id")
    survivors_df = person_df.join(members_df, "person_id", "left").where(
        is_unmatched | expr("person_id = survivor_id")
    )
    score = when(is_unmatched, col("score")).otherwise(col("merged_score"))
    return survivors_df.withColumn("score", score).select(PERSON.columns)


def _get_person_foreign_keys(table: Table) -> list[str]:
    return [field.name for field in table.fields if field.parent == PERSON.name]


def _remap_foreign_keys(df: DataFrame, table: Table, id_map_df: DataFrame) -> DataFrame:
    for column in _get_person_foreign_keys(table):
        joined_df = df.join(
            id_map_df.withColumnRenamed("person_id", column), column, "left"
        )
        df = joined_df.withColumn(column, coalesce("survivor_id", column)).select(
            table.columns
        )
    return df


def _build_merge_summary(
    original: dict[Table, DataFrame],
    members_df: DataFrame,
    scores_df: DataFrame,
    bans_df: DataFrame,
) -> DataFrame:
    def count_by_person(df: DataFrame, id_cols: list[str], count_col: str) -> DataFrame:
        references_df = df.select(explode(array(*id_cols)).alias("person_id"))
        return references_df.groupBy("person_id").agg(count("*").alias(count_col))

    drivers_df = members_df.select(col("person_id").alias("driver_id"))
    member_fines_df = materialize(
        original[FINE].join(drivers_df, "driver_id", "left_semi")
    )
    count_dfs = [
        count_by_person(original[table], _get_person_foreign_keys(table), "references")
        for table in TABLES[1:]
    ]
    count_dfs.append(
        count_by_person(
            ledger.automatic_bans(original[PERSON], member_fines_df),
            ["driver_id"],
            "before",
        )
    )
    count_dfs.append(count_by_person(bans_df, ["driver_id"], "after"))
    moved_references = when(expr("person_id <> survivor_id"), col("references"))
    return (
        union_all([*count_dfs, scores_df.select("person_id", "score")])
        .join(members_df, "person_id", "right")
        .groupBy("survivor_id")
        .agg(
            count_distinct("person_id").alias("members"),
            zeroifnull(F.sum(moved_references)).alias("moved_references"),
            F.max("score").alias("score"),
            zeroifnull(F.sum("before")).alias("bans_before"),
            zeroifnull(F.sum("after")).alias("bans_after"),
        )
        .withColumnRenamed("survivor_id", "person_id")
    )
