"""Maintenance jobs that create, load and query tables in a persistent store.

In this module, `data_dir` is the root of the store itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from roadledger.operators.frames import union_all
from roadledger.registry import imports, layout, migration, quarantine
from roadledger.schema import FEEDS, TABLES, Relation
from roadledger.sources.store import Store


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create six empty tables with their declared schemas, replacing any existing ones."""
    store = Store(spark, data_dir)
    imports.create_tables(store)
    return _count_table_rows(store, *TABLES)


def append_files(
    spark: SparkSession, data_dir: str, table: str, paths: list[str]
) -> DataFrame:
    """Append Parquet batches to a table by column name, filling omitted columns with defaults."""
    store = Store(spark, data_dir)
    target = _named(table, TABLES)
    imports.append_batches(store, target, map(spark.read.parquet, paths))
    return _count_table_rows(store, target)


def import_files(spark: SparkSession, data_dir: str, feed: str, path: str) -> DataFrame:
    """Convert a directory of delimited feed files into a typed table, flagging invalid values."""
    return imports.import_delimited(Store(spark, data_dir), _named(feed, FEEDS), path)


def migrate_registry(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Migrate an unvalidated registry from delimited files into new tables, enforcing all rules."""
    store = Store(spark, data_dir)
    migration.migrate(store, path)
    return migration.read_outcomes(store)


def release_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert quarantined rows whose parent person or vehicle now exists, without reading a feed."""
    store = Store(spark, data_dir)
    quarantine.release_orphans(store)
    return quarantine.get_retry_outcomes(store)


def officer_thefts(spark: SparkSession, data_dir: str, officer_id: str) -> DataFrame:
    """Fetch one officer's theft reports from the bucketed layout, scanning a single bucket."""
    return layout.open_layout(Store(spark, data_dir)).rows_of(officer_id)


def _named(name: str, relations: tuple[Relation, ...]) -> Relation:
    relations_by_name = {relation.name: relation for relation in relations}
    if name not in relations_by_name:
        raise ValueError(f"{name} is none of {', '.join(relations_by_name)}")
    return relations_by_name[name]


def _count_table_rows(store: Store, *tables: Relation) -> DataFrame:
    counts = (
        store.read(table.name).agg(lit(table.name), count("*")) for table in tables
    )
    return union_all(df.toDF("table_name", "row_count") for df in counts)
