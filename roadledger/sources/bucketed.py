"""Tables bucketed by a single key, used in place of a database index."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod

from roadledger.operators.frames import union_all
from roadledger.operators.skew import SALT_COL, Salting
from roadledger.runtime.concurrency import run_concurrently
from roadledger.runtime.filesystem import Folder


@dataclass(frozen=True)
class BucketLayout:
    """A table's bucketing spec and the source version that its bucketed copy reflects.

    Attributes:
        copies: Maps the name of each immutable source segment to the *part* that holds its rows.
    """

    key: str
    buckets: int
    schema: str = ""
    copies: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class BucketedTable:
    """A copy of a table under `root`, bucketed and sorted by key and reusable across sessions.

    A key lookup reads one bucket, and grouping by the key needs no shuffle. Because a single task
    reads each bucket, rows with hot keys go to a separate partition, `busy=1`, which is written and
    read in parallel.
    """

    spark: SparkSession
    root: str
    table: str
    layout: BucketLayout

    @property
    def key(self) -> str:
        return self.layout.key

    @property
    def name(self) -> str:
        return f"{self.table}_by_{self.key}"

    @property
    def parts(self) -> list[str]:
        return sorted(self.layout.copies.values())

    def follow(self, segments: Mapping[str, Callable[[], DataFrame]]) -> BucketLayout:
        """Return a layout synced with the source segments, reading and copying only the new ones.

        Each copy goes to a new folder, which is visible only once the returned layout is committed.
        """
        existing = {
            name: part for name, part in self.layout.copies.items() if name in segments
        }
        new_dfs = {
            name: read() for name, read in segments.items() if name not in existing
        }
        parts = run_concurrently(
            self.spark, [partial(self._write, df) for df in new_dfs.values()]
        )
        schemas = (df.schema.toNullable().toDDL() for df in new_dfs.values())
        schema = next(schemas, self.layout.schema)
        return replace(
            self.layout, schema=schema, copies=existing | dict(zip(new_dfs, parts))
        )

    def read(self) -> DataFrame:
        return self._bucketed().drop("part", "busy")

    def rows_of(self, key_value: object) -> DataFrame:
        """Return the rows for one key, scanning only that key's bucket."""
        return self.read().where(col(self.key) == key_value)

    def aggregate(self, *agg_exprs: Column) -> DataFrame:
        """Aggregate by key. Only the partial aggregates of hot keys are shuffled."""
        cold_df = self._bucketed().where(col("busy") == 0)
        hot_df = self._files(1)
        if len(self.parts) > 1 and hot_df.inputFiles():
            # A key can be hot in only some parts. Each part has at most one hot key per slice.
            hot_keys = broadcast(hot_df.select(col(self.key).alias("_busy")).distinct())
            is_hot_key = col(self.key).eqNullSafe(col("_busy"))
            cold_df = cold_df.join(hot_keys, is_hot_key, "left_anti")
            hot_df = hot_df.union(
                self._files(0).join(hot_keys, is_hot_key, "left_semi")
            )
        return union_all(
            df.groupBy(self.key).agg(*agg_exprs) for df in (cold_df, hot_df)
        )

    def _write(self, df: DataFrame) -> str:
        part = uuid.uuid4().hex
        num_buckets = self.layout.buckets
        salting = Salting.of(df, self.key)
        if salting.hot is None:
            output_df = df.repartition(num_buckets, self.key).withColumn("busy", lit(0))
        else:
            bucket_id = pmod(F.hash(self.key), lit(num_buckets))
            salted = salting.spread(df).repartition(num_buckets, bucket_id, SALT_COL)
            output_df = salted.withColumn("busy", (col(SALT_COL) > 0).cast("int")).drop(
                SALT_COL
            )
        # Spark writes buckets only through the catalog. Dropping an external table keeps its files.
        writer = output_df.write.option(
            "path", self._folder(part).absolute
        ).partitionBy("busy")
        writer = writer.bucketBy(num_buckets, self.key).sortBy(self.key)
        writer.saveAsTable(f"part_{part}", "parquet")
        self.spark.sql(f"DROP TABLE part_{part}")
        for hot_flag in (0, 1):
            self._folder(part).make(f"busy={hot_flag}")
        return part

    def _folder(self, part: str | None = None) -> Folder:
        root = f"{self.root}/{self.name}"
        return Folder(self.spark, f"{root}/part={part}" if part else root)

    def _files(self, hot_flag: int) -> DataFrame:
        folders = (f"{self._folder(part).path}/busy={hot_flag}" for part in self.parts)
        return self.spark.read.schema(self.layout.schema).parquet(*folders)

    def _bucketed(self) -> DataFrame:
        """Register and read the parts as a catalog table, which Spark requires to use bucketing."""
        spark = self.spark
        location = self._folder().absolute
        version = hashlib.sha256(repr((location, self.parts)).encode()).hexdigest()[:16]
        table = f"{self.name}_{version}"
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table} ({self.layout.schema}, part string, busy int)
            USING parquet PARTITIONED BY (part, busy) CLUSTERED BY ({self.key})
            SORTED BY ({self.key}) INTO {self.layout.buckets} BUCKETS
            LOCATION {_quote_sql_string(location)}"""
        )
        partitions = (
            f"PARTITION (part='{part}', busy={hot_flag})"
            for part in self.parts
            for hot_flag in (0, 1)
        )
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partitions)}")
        return spark.table(table)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
