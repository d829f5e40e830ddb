"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from roadledger.runtime.filesystem import TemporaryFolder
from roadledger.runtime.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_temp_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors. It may be unset only in local mode."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="roadledger-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder that is deleted when the enclosing scope or the application ends."""
    folder = TemporaryFolder(spark, get_scratch_root(spark), f"roadledger-{label}")
    _scoped_temp_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they don't accumulate in long-running jobs."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_temp_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write the rows to scratch storage as Parquet and return a DataFrame that reads the copy.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, it also gives
    downstream steps column pruning, cheap counts, and accurate size statistics for broadcast
    decisions. The copy is read with `spark`, which defaults to the DataFrame's own session.
    """
    spark = spark or rows.sparkSession
    return _copy(spark, rows, create_scratch_folder(spark, "rows"))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute` and delete its intermediate scratch folders."""
    folder = create_scratch_folder(spark, "rows")
    with scratch_scope():
        return _copy(spark, compute(), folder)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize the rows and compute one aggregate over the copy.

    An `Observation` would avoid this small extra read, but in Spark 4.1 it leaves the session
    unserializable, which breaks any MLlib classifier fitted afterwards.
    """
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.agg(metric).first()[0]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the rows and count them without reading any column data from the copy."""
    materialized_df = materialize(rows)
    return materialized_df, materialized_df.count()


class Accumulation:
    """Accumulates rows across the steps of an iterative job without rewriting earlier steps."""

    def __init__(self, first: DataFrame) -> None:
        self._first = first
        self._folder = create_scratch_folder(first.sparkSession, "steps")
        self._steps: list[str] = []

    @property
    def rows(self) -> DataFrame:
        """All accumulated rows. Appended steps share one scan, so the query plan doesn't grow."""
        return (
            self._first.union(self._read(self._steps)) if self._steps else self._first
        )

    def add(self, rows: DataFrame) -> DataFrame:
        """Materialize and append rows with the same columns, returning only the new rows."""
        step_path = f"{self._folder}/{len(self._steps)}"
        rows.select(self._first.columns).write.parquet(step_path)
        self._steps.append(step_path)
        return self._read([step_path])

    def _read(self, step_paths: list[str]) -> DataFrame:
        return self._first.sparkSession.read.schema(self._first.schema).parquet(
            *step_paths
        )


def _copy(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(f"{folder}/data")
    return spark.read.schema(rows.schema).parquet(f"{folder}/data")
