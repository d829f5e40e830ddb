"""Graph analysis of owners linked by vehicle ownership history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from roadledger.operators.components import cluster_by_shared_keys
from roadledger.operators.frames import union_all
from roadledger.operators.ordered import OrderedGroups, lag_struct
from roadledger.operators.pagerank import pagerank
from roadledger.operators.paths import find_nearest_sources
from roadledger.operators.skew import salted_join
from roadledger.registry.plates import REGISTRATION_ORDER
from roadledger.registry.reports import still_missing
from roadledger.runtime.scratch import materialize
from roadledger.sources.tables import read_table, read_tables


def ownership_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group owners into networks: connected components of owners linked by a shared vehicle.

    A network's ID is its lowest `owner_id`. An owner with no shared vehicles forms a singleton
    network.
    """
    ownership = _get_owner_vehicle_pairs(
        *read_tables(spark, data_dir, "vehicle", "registration")
    )
    # Attribute each vehicle to one owner so that summing per network doesn't double-count it.
    attributed = ownership.groupBy("vin").agg(F.min("owner_id").alias("owner_id"))
    by_owner = union_all([ownership.select("owner_id"), attributed]).groupBy("owner_id")
    members = materialize(
        by_owner.agg(count("vin").alias("vehicles"))
        .join(cluster_by_shared_keys(ownership, "owner_id", "vin"), "owner_id", "left")
        .withColumn("component", coalesce("component", "owner_id"))
    )
    networks = members.groupBy("component").agg(
        F.min("owner_id").alias("network_id"),
        count("*").alias("network_owners"),
        F.sum("vehicles").alias("network_vehicles"),
    )
    return salted_join(members, networks, "component").drop("component", "vehicles")


def theft_link_distance(
    spark: SparkSession, data_dir: str, min_vehicles: int = 2
) -> DataFrame:
    """Compute each reachable owner's distance to the nearest source, in shared-vehicle hops.

    A source is the current owner of at least `min_vehicles` unrecovered stolen vehicles.
    """
    vehicle, registration, theft = read_tables(
        spark, data_dir, "vehicle", "registration", "theft"
    )
    unrecovered = vehicle.join(
        still_missing(theft).select("vin").distinct(), "vin", "left_semi"
    )
    sources = (
        unrecovered.groupBy("owner_id").count().where(col("count") >= min_vehicles)
    )
    distances = find_nearest_sources(
        _get_owner_vehicle_pairs(vehicle, registration), sources, "owner_id", "vin"
    )
    return distances.withColumnRenamed("source", "source_id")


def vehicle_trader_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Score owners by PageRank on the seller-to-buyer transfer graph to identify traders."""
    registration = read_table(spark, data_dir, "registration")
    history = OrderedGroups.of(registration, ["vin"], REGISTRATION_ORDER)
    edges = history.annotate(seller=lag_struct("owner_id")).rows.select(
        col("seller.owner_id").alias("source"), col("owner_id").alias("target")
    )
    transfers = edges.where(col("source") != col("target"))
    return pagerank(transfers, iterations).toDF(
        "owner_id", "bought", "sold", "rank_score"
    )


def _get_owner_vehicle_pairs(vehicle: DataFrame, registration: DataFrame) -> DataFrame:
    pairs = union_all(df.select("owner_id", "vin") for df in (vehicle, registration))
    return materialize(pairs.distinct())
