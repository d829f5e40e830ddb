"""Read the registry tables with their declared schemas. Schemas are never inferred."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from roadledger.runtime.filesystem import Folder
from roadledger.runtime.scratch import create_scratch_folder
from roadledger.schema import BAN, BAN_CAUSE, RELATIONS, TABLES, Relation
from roadledger.sources.store import Replace, Store


class TableSource(Protocol):
    """Interface for reading tables by name: a `Store`, a `DataFolder` or an `OverlaySource`."""

    def read(self, table: str) -> DataFrame: ...


class DataFolder:
    """A job's input: a folder with one `<name>.parquet` per table, or a populated store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._store = Store(spark, self.path)

    @property
    def has_automatic_bans(self) -> bool:
        return BAN_CAUSE.name in self._store

    def read(self, table: str) -> DataFrame:
        if table in self._store:
            return self._store.read(table)
        reader = self.spark.read.schema(RELATIONS[table].schema)
        return reader.parquet(f"{self.path}/{table}.parquet")

    def fingerprint(self) -> int:
        """Return a hash of the folder URI, the store version and the table file metadata."""
        folder = Folder(self.spark, self.path)
        existing = filter(folder.exists, (f"{table}.parquet" for table in RELATIONS))
        file_stats = [
            (name, folder.size(name), folder.modified_at(name)) for name in existing
        ]
        state = repr((folder.uri, self._store.version, file_stats))
        return int.from_bytes(hashlib.sha256(state.encode()).digest()[:6])

    def version_of(self, table: str) -> str:
        """Return a version ID that tracks file paths, sizes and mtimes without opening files."""
        if table in self._store:
            return hashlib.sha256(repr(self._store.folders(table)).encode()).hexdigest()
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        checksum = bit_xor(xxhash64("path", "length", "modificationTime"))
        return str(reader.load(f"{self.path}/{table}.parquet").agg(checksum).first()[0])

    def read_entered(self, table: str) -> DataFrame:
        """Read a table's user-entered rows, excluding a store's automatic bans.

        Jobs that derive those bans from the fines would otherwise double-count them.
        """
        if table == BAN.name and self.has_automatic_bans:
            return self.read(table).join(
                self.read(BAN_CAUSE.name), BAN.key, "left_anti"
            )
        return self.read(table)


@dataclass(frozen=True)
class OverlaySource:
    """A table source that reads from `store` and falls back to `beneath` for missing tables."""

    store: Store
    beneath: TableSource

    def read(self, table: str) -> DataFrame:
        return (self.store if table in self.store else self.beneath).read(table)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the user-entered rows of one table."""
    return DataFolder(spark, data_dir).read_entered(table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read the user-entered rows of several tables. Store tables all come from the same commit."""
    folder = DataFolder(spark, data_dir)
    return [folder.read_entered(table) for table in tables]


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register the six tables as temp views for `spark.sql`, dropping the password column."""
    folder = DataFolder(spark, data_dir)
    for table in TABLES:
        folder.read(table.name).drop("password").createOrReplaceTempView(table.name)


def read_stream(
    spark: SparkSession, relation: Relation, path: str, **options: str
) -> DataFrame:
    """Stream the Parquet files that arrive in `path` or any of its subdirectories.

    `options` are passed to Spark's file source, for example `maxBytesPerTrigger="64g"`.
    """
    reader = spark.readStream.schema(relation.schema).option(
        "recursiveFileLookup", True
    )
    return reader.options(**options).parquet(path)


def open_output_store(spark: SparkSession, output_dir: str | None) -> Store:
    """Open the store at `output_dir`, or create one in scratch space for a dry run."""
    return Store(spark, output_dir or create_scratch_folder(spark, "store"))


def publish_table(df: DataFrame, output_dir: str | None, table: str) -> DataFrame:
    """Overwrite `table` in the output store with `df`, then read it back."""
    store = open_output_store(df.sparkSession, output_dir)
    store.commit({table: Replace(df)})
    return store.read(table)


def open_working_copy(
    source: DataFolder, output_dir: str | None, *tables: str
) -> Store:
    """Open the output store, copying any missing `tables` into it from `source`."""
    store = open_output_store(source.spark, output_dir)
    missing = {
        table: Replace(source.read(table)) for table in tables if table not in store
    }
    if BAN.name in missing and source.has_automatic_bans:
        missing[BAN_CAUSE.name] = Replace(source.read(BAN_CAUSE.name))
    if missing:
        store.commit(missing)
    return store
