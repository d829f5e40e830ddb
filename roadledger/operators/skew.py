"""Hot key detection and salted joins for skewed data.

The input is divided into slices, a few for each shuffle partition. A key is hot if it fills two
slices or more. Hot keys are detected in a sample of a fixed number of rows per slice, so both the
sample and the list of hot keys are bounded by the number of slices, not by the data size. Sampling
affects only the partitioning, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    xxhash64,
    zeroifnull,
)

from roadledger.runtime.session import shuffle_partitions

# Groups with fewer rows than this aren't worth splitting across tasks.
SLICE_ROWS_SETTING = "spark.roadledger.minSliceRows"
DEFAULT_SLICE_ROWS = 20_000

MAX_SLICES = 32_768
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 32
SLICES_IN_MEMORY = 16

HOT_KEY_COL = "_hot"
SALT_COL = "_salt"
_LEFT_SALT_COL = "_left_salt"
_NUM_SALTS_COL = "_parts"


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows per slice for this session."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows a Python task holds in memory in this session."""
    return SLICES_IN_MEMORY * get_min_slice_rows(spark)


def get_max_slices(spark: SparkSession) -> int:
    """Return the maximum number of slices per input for this session."""
    return min(MAX_SLICES, SLICES_PER_PARTITION * shuffle_partitions(spark))


def describe_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    build_agg: Callable[[int], Column],
    min_slice_rows: int,
) -> DataFrame | None:
    """Return one row per hot key, with an ID in `HOT_KEY_COL`, or None if no key is hot.

    `build_agg` receives the number of sampled rows that represent one slice, and returns an
    aggregate over a key's sampled rows. The result has at most `MAX_SLICES` rows. It is collected
    and returned as local data, so every stage and retried task partitions the keys identically.
    """
    spark = rows.sparkSession
    row_count = rows.count()
    max_slices = get_max_slices(spark)
    slice_rows = max(min_slice_rows, math.ceil(row_count / max_slices))
    if row_count < 2 * slice_rows:
        return None
    samples_per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    hot_keys = (
        rows.sample(fraction=samples_per_slice / slice_rows, seed=0)
        .groupBy(*keys)
        .agg(count("*").alias("_sampled"), build_agg(samples_per_slice))
        .where(col("_sampled") >= 2 * samples_per_slice)
        .drop("_sampled")
    )
    arrow_table = hot_keys.limit(max_slices).toArrow()
    if not arrow_table.num_rows:
        return None
    indexed_table = arrow_table.append_column(
        HOT_KEY_COL, pa.array(range(arrow_table.num_rows), pa.int32())
    )
    return spark.createDataFrame(
        indexed_table, hot_keys.withColumn(HOT_KEY_COL, lit(0)).schema
    )


def join_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the columns of `hot_keys` with a null-safe broadcast join, avoiding a shuffle."""
    renamed = hot_keys.withColumnsRenamed({key: f"_hot_{key}" for key in keys})
    join_conditions = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in keys]
    return rows.join(broadcast(renamed), join_conditions, "left").drop(
        *(f"_hot_{k}" for k in keys)
    )


@dataclass(frozen=True)
class Salting:
    """A salting scheme for column `key` that gives each hot key one salt per slice it fills."""

    key: str
    hot: DataFrame | None

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, min_slice_rows: int | None = None
    ) -> Salting:
        def count_salts(samples_per_slice: int) -> Column:
            return ceil(count("*") / samples_per_slice).alias(_NUM_SALTS_COL)

        min_slice_rows = min_slice_rows or get_min_slice_rows(rows.sparkSession)
        return cls(
            key, describe_hot_keys(rows.select(key), [key], count_salts, min_slice_rows)
        )

    @property
    def columns(self) -> list[str]:
        """The columns to shuffle by."""
        return [self.key] if self.hot is None else [self.key, SALT_COL]

    def spread(self, rows: DataFrame) -> DataFrame:
        """Assign each row of a hot key one salt, numbered from 1. Other rows get salt 0.

        The salt is derived from a hash of the row, so it is deterministic across task retries.
        """
        salt = pmod(xxhash64(*rows.columns), col(_NUM_SALTS_COL)) + 1
        return self._with_salt(rows, zeroifnull(salt))

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row of a hot key once per salt."""
        salts = sequence(
            isnotnull(_NUM_SALTS_COL).cast("long"), zeroifnull(_NUM_SALTS_COL)
        )
        return self._with_salt(rows, explode(salts))

    def _with_salt(self, rows: DataFrame, salt: Column) -> DataFrame:
        if self.hot is None:
            return rows
        return (
            join_hot_keys(rows, self.hot, [self.key])
            .withColumn(SALT_COL, salt)
            .drop(_NUM_SALTS_COL, HOT_KEY_COL)
        )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Equi-join two DataFrames, salting each hot key of `left` to spread it across tasks.

    Spark's own skew handling covers a join of two freshly shuffled inputs. It doesn't apply when
    `right` was just grouped by the join key, so use this join there. Only the rows of `right` that
    have a hot key are replicated.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`.
        like: A DataFrame with about the same key distribution as `left` that is cheaper to sample,
            such as the table that `left` is derived from.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copied rows")
    salting = Salting.of(left if like is None else like, on)
    return (
        salting.spread(left)
        .join(salting.copy(right), salting.columns, how)
        .drop(SALT_COL)
    )


def fan_out_join(left: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Perform a many-to-many inner join, salting keys that are hot on either side.

    Spark splits skewed joins by input size in bytes, so it misses skew caused by output fan-out.
    """
    rows_per_side = math.isqrt(get_max_task_rows(left.sparkSession))
    left_salting = Salting.of(left, on, rows_per_side)
    right_salting = Salting.of(right, on, rows_per_side)
    left = left_salting.spread(left).withColumnRenamed(SALT_COL, _LEFT_SALT_COL)
    right = left_salting.copy(right).withColumnRenamed(SALT_COL, _LEFT_SALT_COL)
    join_keys = (
        right_salting.columns
        if left_salting.hot is None
        else [*right_salting.columns, _LEFT_SALT_COL]
    )
    return (
        right_salting.copy(left)
        .join(right_salting.spread(right), join_keys)
        .drop(SALT_COL, _LEFT_SALT_COL)
    )


@contextmanager
def repeated_joins(
    rows: DataFrame, on: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins with `rows`, which are salted, shuffled and sorted only once.

    They stay cached until the context exits. A lost executor's partitions are rebuilt from `rows`.
    """
    spark = rows.sparkSession
    salting = Salting.of(rows, on)
    num_partitions = min(
        shuffle_partitions(spark), 1 + rows.count() // get_min_slice_rows(spark)
    )
    partitioned = salting.spread(rows).repartition(num_partitions, *salting.columns)
    cached = partitioned.sortWithinPartitions(*salting.columns).persist()
    try:
        yield lambda other: cached.join(salting.copy(other), salting.columns).drop(
            SALT_COL
        )
    finally:
        cached.unpersist()
