"""Approximate counts and percentiles using sketches, whose size is independent of the row count."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    call_function,
    col,
    count,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    month,
    percentile_approx,
    spark_partition_id,
    xxhash64,
    year,
)

from roadledger.sources.tables import publish_table, read_table, read_tables

PERCENTILES = (25, 50, 75, 90, 99)

# A monthly HyperLogLog sketch has 2**14 registers, which gives a standard error of about 0.8%.
_MONTHLY_SKETCH_BITS = 14

# Per-task sketches are first merged into this many groups, so no single task receives all of them.
_MERGE_GROUPS = 1024


def approx_drivers_per_officer(
    spark: SparkSession, data_dir: str, error: float = 0.025
) -> DataFrame:
    """Estimate the distinct drivers fined by each officer, with relative standard error `error`."""
    approx_drivers = approx_count_distinct("driver_id", error)
    by_officer = read_table(spark, data_dir, "fine").groupBy("officer_id")
    return by_officer.agg(
        count("*").alias("fines"), approx_drivers.alias("approx_drivers")
    )


def approx_fined_drivers_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store monthly sketches of fined drivers and roll them up by month, year and overall."""
    # Hash the IDs first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("driver_id"), _MONTHLY_SKETCH_BITS)
    monthly_sketches = (
        read_table(spark, data_dir, "fine")
        .groupBy(year("fine_date").alias("year"), month("fine_date").alias("month"))
        .agg(count("*").alias("fines"), sketch.alias("drivers"))
    )
    periods = array(
        format_string("%04d-%02d", "year", "month"),
        format_string("%04d", "year"),
        lit("all"),
    )
    return (
        publish_table(monthly_sketches, output_dir, "monthly_fined_drivers")
        .withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("fines").alias("fines"),
            hll_sketch_estimate(hll_union_agg("drivers")).alias("approx_drivers"),
        )
    )


def approx_damage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate damage percentiles per vehicle type, which are robust to data entry outliers.

    Each estimate is a reported amount with a rank error of at most about 0.01% of the group size.
    """
    theft, vehicle = read_tables(spark, data_dir, "theft", "vehicle")
    quantiles = percentile_approx(
        "damage", [p / 100 for p in PERCENTILES], accuracy=10_000
    )
    by_percentile = map_from_arrays(lit(list(PERCENTILES)), "amounts")
    return (
        theft.join(vehicle, "vin")
        .groupBy("vehicle_type")
        .agg(count("*").alias("thefts"), quantiles.alias("amounts"))
        .select(
            "vehicle_type",
            "thefts",
            explode(by_percentile).alias("percentile", "damage"),
        )
        .select("vehicle_type", "percentile", "thefts", "damage")
    )


def approx_frequent_plates(
    spark: SparkSession, data_dir: str, min_share: float = 0.0025, error: float = 0.0005
) -> DataFrame:
    """Find plates with at least `min_share` of all lookups, including duplicate deliveries.

    Each estimated share is within `error` of the true share.
    """
    if not 0 < error <= min_share / 2:
        raise ValueError("the error must be positive and at most half of min_share")
    # The error bound of a frequent-items sketch is 3.5 * row count / sketch size.
    capacity = math.ceil(3.5 / error)
    max_plates = math.ceil(1 / (min_share - error))
    plates = read_table(spark, data_dir, "plate_request").where(col("plate") != "")
    partial_sketches = plates.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("rows"),
        call_function("approx_top_k_accumulate", col("plate"), lit(capacity)).alias(
            "sketch"
        ),
    )
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("rows"),
        call_function("approx_top_k_combine", col("sketch"), lit(capacity)).alias(
            "sketch"
        ),
    )
    top_plates = call_function("approx_top_k_estimate", col("sketch"), lit(max_plates))
    counts = merged_sketch.select(
        "rows", inline(top_plates).alias("plate", "approx_requests")
    )
    return counts.where(col("approx_requests") >= col("rows") * min_share).drop("rows")
