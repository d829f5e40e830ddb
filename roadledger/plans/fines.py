"""Reports on fines: licence class statistics, trends, offence associations and audit sampling."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode_outer,
    lit,
    month,
    size,
    split,
    transform,
    trim,
    trunc,
    xxhash64,
    year,
)

from roadledger.functions.text import ascii_upper
from roadledger.operators.itemsets import frequent_itemsets
from roadledger.operators.ordered import OrderedGroups, row_number, group_aggregate
from roadledger.sources.tables import read_table, read_tables

NO_LICENCE = "none"


def licence_class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the holders of each licence class and all of their fines.

    Classes are trimmed, uppercased and deduplicated. A person is counted in full under each of
    their classes, or under `none` if they have no class.
    """
    person, fine = read_tables(spark, data_dir, "person", "fine")
    tokens = transform(
        split(ascii_upper(col("licence_classes")), ","), lambda x: trim(x)
    )
    classes = array_distinct(array_remove(tokens, ""))
    fine_counts = fine.groupBy(col("driver_id").alias("person_id")).count()
    return (
        person.join(fine_counts, "person_id", "left")
        .select(explode_outer(classes).alias("licence_class"), "count")
        .fillna({"licence_class": NO_LICENCE})
        .groupBy("licence_class")
        .agg(
            count("*").alias("holders"),
            count("count").alias("fined_holders"),
            coalesce(F.sum("count"), lit(0)).alias("fines"),
        )
    )


def monthly_fine_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fines by reason and month, with prior-year and rolling 12-month counts."""
    monthly_totals = (
        read_table(spark, data_dir, "fine")
        .groupBy("reason", trunc("fine_date", "month").alias("month_start"))
        .agg(count("*").alias("fines"), F.sum("points").alias("total_points"))
    )
    # There is now one row per reason and month. Use range frames, since months may be missing.
    month_number = year("month_start") * 12 + month("month_start")
    window = Window.partitionBy("reason").orderBy(month_number)
    prior_year_fines = F.sum("fines").over(window.rangeBetween(-12, -12))
    return monthly_totals.withColumns(
        {
            "fines_year_before": coalesce(prior_year_fines, lit(0)),
            "fines_12_months": F.sum("fines").over(window.rangeBetween(-11, 0)),
        }
    )


def offence_associations(
    spark: SparkSession, data_dir: str, min_share: float = 0.02, min_drivers: int = 5
) -> DataFrame:
    """Find frequent itemsets of offences committed by the same driver, with their lift."""
    fine = read_table(spark, data_dir, "fine")
    itemsets = frequent_itemsets(
        fine, "driver_id", "reason", Fraction(str(min_share)), min_drivers
    )
    return itemsets.select(
        array_join("items", " | ").alias("reasons"),
        size("items").alias("set_size"),
        col("baskets").alias("drivers"),
        "lift",
    )


def fine_audit_sample(
    spark: SparkSession, data_dir: str, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Draw an audit sample of fines, stratified by officer, with sampling weights.

    Each officer's sample size is their fine count divided by `one_in`, rounded up. Fines are ranked
    by a hash of the seed and fine ID, so the same seed gives the same sample regardless of storage
    layout or partitioning.
    """
    fine = read_table(spark, data_dir, "fine").withColumn(
        "lot", xxhash64(lit(seed), "fine_id")
    )
    ranked = OrderedGroups.of(fine, ["officer_id"], ["lot", "fine_id"]).annotate(
        turn=row_number(), officer_fines=group_aggregate(F.sum, lit(1))
    )
    sample_size = ceil(col("officer_fines") / one_in)
    weight = (col("officer_fines") / sample_size).alias("weight")
    sample = ranked.rows.where(col("turn") <= sample_size)
    return sample.select("fine_id", "officer_id", "driver_id", "officer_fines", weight)
