"""Entity resolution and deduplication for person records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    isnotnull,
    length,
    levenshtein,
    lit,
    min_by,
    regexp_replace,
    struct,
    trim,
    zeroifnull,
)

from roadledger.functions.conversion import empty_to_null, to_iso_date
from roadledger.functions.text import ascii_lower, fold
from roadledger.operators.components import cluster_by_shared_keys
from roadledger.operators.frames import concat_matching_names
from roadledger.operators.skew import salted_join
from roadledger.registry import linkage, merging
from roadledger.registry.linkage import MATCH_FIELDS
from roadledger.runtime.scratch import materialize, scratch_scope
from roadledger.sources.tables import DataFolder, open_output_store, read_tables


def person_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate person records and sum the points across each cluster's IDs.

    Two records are linked if their IDs differ only in the slash, or if they have the same birth
    date and email.
    """
    person, fine = read_tables(spark, data_dir, "person", "fine")
    clusters = linkage.cluster_deterministic_matches(person)
    by_driver = fine.groupBy(col("driver_id").alias("person_id"))
    cluster_totals = (
        clusters.join(
            by_driver.agg(F.sum("points").alias("points")), "person_id", "left"
        )
        .groupBy("component")
        .agg(
            F.min("person_id").alias("cluster_id"),
            count("*").alias("members"),
            coalesce(F.sum("points"), lit(0)).alias("cluster_points"),
        )
    )
    return salted_join(clusters, cluster_totals, "component").drop("component")


def merge_duplicate_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each identity cluster into its lowest ID throughout the registry, in one commit.

    Returns one row per surviving record, with the number of remapped references, the merged score,
    and automatic ban counts before and after. Each run recomputes from the input, so reruns are
    idempotent.
    """
    source = DataFolder(spark, data_dir)
    store = open_output_store(spark, output_dir)
    if store.root == source.path:
        raise ValueError(
            "a merge starts from its input every time, so it must write elsewhere"
        )
    with scratch_scope():
        store.commit(merging.merge_people(source))
    return store.read(merging.SUMMARY_TABLE)


def fuzzy_person_linkage(
    spark: SparkSession, data_dir: str, min_evidence: float = 7.0
) -> DataFrame:
    """Cluster likely duplicates among stored and incoming person records for manual review.

    Two records are linked if their names are within one typo and they match on some of birth
    number, birth date, email and address; or, regardless of name, on email plus birth number or
    date. The matching values must be rare enough that a record's chance of a false match is at most
    1 in 2^`min_evidence`. See `roadledger.registry.linkage`.

    Returns one row per linked record. `entity_id` is the `record_id` of the cluster's canonical
    record, with stored records preferred. `agrees_on` and `similarity` (0 to 1) compare each record
    with the canonical record.
    """
    records = _prepare_linkage_records(
        *read_tables(spark, data_dir, "person", "person_feed")
    )
    clusters = cluster_by_shared_keys(
        linkage.build_linkage_keys(records, min_evidence), "record_id", "key"
    )
    full_name = empty_to_null(concat_ws(" ", "given", "family"))
    members = materialize(
        records.join(clusters, "record_id").withColumn("name", full_name)
    )
    canonical_order = struct(isnotnull("seq"), "seq", "record_id")
    entities = members.groupBy("component").agg(
        min_by(struct("record_id", "name", *MATCH_FIELDS), canonical_order).alias(
            "main"
        ),
        count("*").alias("records"),
    )

    matches = {field: col(field) == col("main")[field] for field in MATCH_FIELDS}
    match_ratio = sum(zeroifnull(flag.cast("int")) for flag in matches.values()) / len(
        matches
    )
    max_length = greatest(length("name"), length("main.name"))
    name_similarity = coalesce(
        1 - levenshtein("name", "main.name") / max_length, lit(0.0)
    )
    return salted_join(members, entities, "component").select(
        col("main.record_id").alias("entity_id"),
        "record_id",
        "source",
        "seq",
        "person_id",
        "first_name",
        "last_name",
        "records",
        concat_matching_names(matches).alias("agrees_on"),
        ((name_similarity + match_ratio) / 2).alias("similarity"),
    )


def _prepare_linkage_records(person: DataFrame, feed: DataFrame) -> DataFrame:
    def normalize_records(
        df: DataFrame, source: str, key: str, birth_date: Column
    ) -> DataFrame:
        return df.select(
            concat_ws(":", lit(source), key).alias("record_id"),
            lit(source).alias("source"),
            "seq",
            "person_id",
            "first_name",
            "last_name",
            empty_to_null(fold(col("first_name"))).alias("given"),
            empty_to_null(fold(col("last_name"))).alias("family"),
            empty_to_null(regexp_replace("person_id", "[^0-9]", "")).alias(
                "birth_number"
            ),
            birth_date.cast("string").alias("birth_date"),
            empty_to_null(ascii_lower(trim("email"))).alias("email"),
            empty_to_null(fold(col("address"))).alias("address"),
        )

    with_null_seq = person.withColumn("seq", lit(None).cast("long"))
    stored = normalize_records(with_null_seq, "person", "person_id", col("birth_date"))
    incoming = normalize_records(
        feed, "person_feed", "seq", to_iso_date(col("birth_date"))
    )
    return materialize(stored.union(incoming.distinct()))
