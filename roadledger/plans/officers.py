"""Officer reports on workload, theft recovery rates and strictness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    min_by,
    sqrt,
    struct,
    when,
)

from roadledger.functions.ratios import ratio
from roadledger.operators.frames import union_all
from roadledger.operators.ordered import group_aggregate
from roadledger.operators.ranking import rank_descending
from roadledger.operators.skew import salted_join
from roadledger.registry.reports import recovery_counts, with_recovery_rate
from roadledger.runtime.scratch import materialize, materialize_with_metric
from roadledger.schema import OFFICER
from roadledger.sources.tables import read_table, read_tables

# Maps each workload count column to its source table.
_WORKLOAD_TABLES = {
    "registrations": "registration",
    "thefts": "theft",
    "fines": "fine",
    "manual_bans": "ban",
}


def officer_recovery_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recovery rate of every officer, and of anyone else who has recorded a theft."""
    person, theft = read_tables(spark, data_dir, "person", "theft")
    counts = theft.groupBy(col("officer_id").alias("person_id")).agg(*recovery_counts())
    person_counts = (
        person.join(counts, "person_id", "left")
        .where((col("person_type") == OFFICER) | isnotnull("total"))
        .select("person_id", "total", "recovered")
    )
    return with_recovery_rate(person_counts.fillna(0))


def officer_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records created by each officer, with their rank and share in the department.

    Automatic bans have no officer and are excluded. Ties share a rank, and officers without a
    department are ranked as one group.
    """
    person, *tables = read_tables(spark, data_dir, "person", *_WORKLOAD_TABLES.values())
    records = union_all(
        df.select(col("officer_id").alias("person_id"), lit(1).alias(name))
        for name, df in zip(_WORKLOAD_TABLES, tables)
    )
    counts = records.groupBy("person_id").agg(
        *(F.count(name).alias(name) for name in _WORKLOAD_TABLES),
        F.count("*").alias("records"),
    )
    officers = person.where(col("person_type") == OFFICER)
    workload = materialize(
        officers.select("person_id", "department")
        .join(counts, "person_id", "left")
        .fillna(0)
    )
    count = col("records")
    ranked = rank_descending(
        workload,
        ["department"],
        count,
        "person_id",
        "rank",
        everyone=group_aggregate(F.sum, count),
    )
    return ranked.select(
        *workload.columns,
        col("rank").cast("int").alias("department_rank"),
        ratio(count, col("everyone")).alias("department_share"),
    )


def officer_strictness(
    spark: SparkSession, data_dir: str, z_threshold: float = 4.0
) -> DataFrame:
    """Flag officers who exceed an offence's usual points far more often than their colleagues.

    The usual points are the mode for the reason, with ties broken by the lowest value.
    `z_score` compares an officer's strict fine count with that expected from the overall rate.
    """
    fine = read_table(spark, data_dir, "fine")
    fine_counts = materialize(fine.groupBy("officer_id", "reason", "points").count())
    modal_points = (
        fine_counts.groupBy("reason", "points")
        .agg(F.sum("count").alias("count"))
        .groupBy("reason")
        .agg(min_by("points", struct(-col("count"), "points")).alias("usual"))
    )
    strict_count = when(col("points") > col("usual"), col("count")).otherwise(0)
    per_officer, strict_rate = materialize_with_metric(
        salted_join(fine_counts, modal_points, "reason")
        .groupBy("officer_id")
        .agg(F.sum("count").alias("fines"), F.sum(strict_count).alias("strict_fines")),
        ratio(F.sum("strict_fines"), F.sum("fines")),
    )
    expected = col("fines") * lit(strict_rate)
    z_score = ratio(
        col("strict_fines") - expected, sqrt(expected * (1 - lit(strict_rate)))
    )
    is_outlier = coalesce(z_score > z_threshold, lit(False))
    return per_officer.withColumns({"z_score": z_score, "unusual": is_outlier})
