"""Utilities for code that runs on Spark's Python workers."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import SparkSession

from roadledger.runtime.filesystem import TemporaryFolder
from roadledger.runtime.scratch import get_scratch_root

_PACKAGE = "roadledger"
_ARCHIVE = "roadledger-workers.zip"

_shipped_sessions = weakref.WeakSet()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the Python workers so they can import it without installing it."""
    with _shipping_lock:
        if spark.sparkContext in _shipped_sessions:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_module_sources(
                resources.files(_PACKAGE), _PACKAGE
            ):
                archive.writestr(name, source)
        folder = TemporaryFolder(spark, get_scratch_root(spark), "roadledger-code")
        folder.publish_bytes(_ARCHIVE, buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.uri}/{_ARCHIVE}")
        _shipped_sessions.add(spark.sparkContext)


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the input in batches of `batch_size` rows. The last may be smaller; none is empty."""
    buffered: list[pa.RecordBatch] = []
    rows_needed = batch_size
    for batch in batches:
        while batch.num_rows >= rows_needed:
            yield pa.concat_batches([*buffered, batch.slice(0, rows_needed)])
            batch = batch.slice(rows_needed)
            buffered = []
            rows_needed = batch_size
        buffered.append(batch)
        rows_needed -= batch.num_rows
    if rows_needed < batch_size:
        yield pa.concat_batches(buffered)


def _iter_module_sources(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
