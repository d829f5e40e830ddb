"""A store of Parquet tables with atomic multi-table commits.

A single fine changes three tables, but plain Parquet can neither update them atomically nor
overwrite a folder that the same job is reading. Every write therefore goes to a new folder, and a
small versioned commit file then lists the folders that make up each table:

    fine/1f0c.../part-*.parquet
    fine/9b27.../part-*.parquet
    _commits/2.json

A job that fails before publishing its commit file leaves the tables unchanged. The file also
records each job's progress, so a restart can skip completed steps. Only one `Store` instance may
write to a folder at a time, but streams in the same application can share that instance.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, isnull, lit, max_by, struct
from pyspark.sql.types import StructType

from roadledger.operators.frames import create_empty_df, union_all
from roadledger.runtime.concurrency import run_concurrently
from roadledger.runtime.filesystem import Folder
from roadledger.runtime.scratch import scratch_scope
from roadledger.sources.bucketed import BucketedTable, BucketLayout
from roadledger.sources.keyed import sorted_writer

# An upsert writes only the changed rows. Above this many upsert folders, the most recent ones are
# compacted to keep reads cheap. The table is fully rewritten only once pending upserts reach this
# fraction of its size in bytes.
MAX_PENDING_UPSERTS = 8
MAX_PENDING_SHARE = 0.25

# Compact this many appended folders into one, so streaming writes don't accumulate small folders.
APPENDS_PER_MERGE = 64

_REMOVED = "_removed"

_logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Replace:
    """Overwrite the entire table with `rows`."""

    rows: DataFrame
    sorted_by: str | None = None


@dataclass(frozen=True)
class Append:
    """Append `rows` to the table, matching columns by name.

    If `sorted_by` is set, the files are sorted by that column so that filters on it can skip most
    of the data.
    """

    rows: DataFrame
    sorted_by: str | None = None


@dataclass(frozen=True)
class Upsert:
    """Update or insert `rows` by key, and delete the keys in `remove`.

    Keys must be non-null and unique across `rows` and `remove` combined.
    """

    rows: DataFrame
    key: Sequence[str]
    remove: DataFrame | None = None
    sorted_by: str | None = None


@dataclass(frozen=True)
class Drop:
    """Drop the table from the store if it exists."""


Change = Replace | Append | Upsert | Drop
Changes = dict[str, Change]

# Writes a DataFrame to a new folder of one table and returns the folder's relative path.
_Writer = Callable[[DataFrame], str]


class ConcurrentWriteError(RuntimeError):
    """Another writer has committed since this store was opened."""


@dataclass(frozen=True)
class _TableManifest:
    """A table's folders: `parts` hold the base data, and `upserts` apply in order by `key`."""

    schema: str
    parts: Sequence[str]
    unmerged_parts: int = 0
    key: Sequence[str] = ()
    upserts: Sequence[str] = ()


class Store:
    """A snapshot of the tables under `root` at open time, plus this instance's own commits."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._log = Folder(spark, f"{self.root}/_commits")
        self.layouts: dict[str, BucketLayout] = {}
        self._tables: dict[str, _TableManifest] = {}
        self._progress: dict[str, int] = {}
        self._last_ids: dict[str, tuple[list[str], int | None]] = {}
        self._turn = threading.RLock()
        self.version = self._latest_version()
        if self.version:
            state = json.loads(self._log.read_text(f"{self.version}.json"))
            self._tables = {
                name: _TableManifest(**entry) for name, entry in state["tables"].items()
            }
            self._progress = state["progress"]
            self._last_ids = state.get("last_ids", {})
            self.layouts = {
                name: BucketLayout(**entry)
                for name, entry in state.get("layouts", {}).items()
            }

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def read(self, table: str, matching: DataFrame | None = None) -> DataFrame:
        """Read the table's current snapshot. Later commits don't affect the returned DataFrame.

        Args:
            matching: Semi-join the table with this DataFrame on all of its columns. Spark
                broadcasts the keys of a small batch, avoiding a large table shuffle per batch.
        """
        if table not in self:
            raise KeyError(f"the store at {self.root} has no table {table}")
        return self._rows(self._tables[table], matching)

    def read_or_empty(
        self, table: str, schema: StructType | str, matching: DataFrame | None = None
    ) -> DataFrame:
        """Like `read`, but return an empty DataFrame with `schema` if the table doesn't exist."""
        return (
            self.read(table, matching)
            if table in self
            else create_empty_df(self.spark, schema)
        )

    def last_id(self, table: str) -> int:
        """Return the maximum value of the table's first column, or 0 if the table is empty.

        Folders are immutable, so a stream that calls this after every batch scans only new ones.
        """
        manifest = self._tables[table]
        parts = [*manifest.parts, *manifest.upserts]
        scanned_parts, max_id = self._last_ids.get(table, ([], None))
        if parts[0] not in scanned_parts:
            scanned_parts, max_id = [], None
        if new_parts := sorted({*parts} - {*scanned_parts}):
            df = self._scan(new_parts, manifest.schema)
            max_id = df.agg(greatest(F.max(df[0]), lit(max_id))).first()[0]
        self._last_ids[table] = parts, max_id
        return max_id or 0

    def progress(self, job: str) -> int | None:
        """Return the last step committed by `job`, if any."""
        return self._progress.get(job)

    def commit(
        self,
        changes: Mapping[str, Change],
        progress: Mapping[str, int] | None = None,
        layouts: Mapping[str, BucketLayout] | None = None,
    ) -> None:
        """Write the changes concurrently, then publish them atomically with the job progress.

        A table keeps its bucket layout until it is dropped. Regardless of which job changes the
        table, its new folders are synced to the bucketed copy in the same commit.
        """
        writes = {
            table: partial(self._apply, table, change)
            for table, change in changes.items()
            if not isinstance(change, Drop)
        }
        with self._turn:
            written = dict(zip(writes, run_concurrently(self.spark, writes.values())))
            unchanged = {
                table: manifest
                for table, manifest in self._tables.items()
                if table not in changes
            }
            tables = unchanged | written
            synced_layouts = {
                table: (
                    self._follow(table, layout, tables[table])
                    if table in tables
                    else layout
                )
                for table, layout in (self.layouts | dict(layouts or {})).items()
                if not isinstance(changes.get(table), Drop)
            }
            self._publish(tables, self._progress | dict(progress or {}), synced_layouts)
            _logger.info(
                "commit %d of %s changed %s",
                self.version,
                self.root,
                ", ".join(changes),
            )

    def commit_once(
        self, job: str, step: int, prepare_changes: Callable[[], Changes]
    ) -> bool:
        """Prepare and commit a job step, unless that step or a later one is already committed.

        Jobs sharing this instance use one lock, so nothing changes between prepare and commit.
        """
        with self._turn, scratch_scope():
            last_step = self.progress(job)
            is_new = last_step is None or step > last_step
            if is_new:
                self.commit(prepare_changes(), {job: step})
        return is_new

    def compact(self, table: str) -> None:
        """Rewrite a table fragmented by many small commits into a single folder."""
        with self._turn:
            self.commit({table: Replace(self.read(table).hint("rebalance"))})

    def folders(self, table: str) -> list[str]:
        """Return the table's active folders. Any others are superseded or were never committed.

        The store never deletes files, since a reader may still be using an older version.
        """
        manifest = self._tables[table]
        return [f"{self.root}/{part}" for part in (*manifest.parts, *manifest.upserts)]

    def _latest_version(self) -> int:
        """Binary-search the versions, which are contiguous from 1, to avoid listing a long log."""

        def is_missing(version: int) -> bool:
            return not self._log.exists(f"{version}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _publish(
        self,
        tables: dict[str, _TableManifest],
        progress: dict[str, int],
        layouts: dict[str, BucketLayout],
    ) -> None:
        state = {"tables": tables, "progress": progress, "layouts": layouts}
        payload = json.dumps(
            state | {"last_ids": dict(self._last_ids)}, indent=1, default=asdict
        )
        try:
            self._log.publish_text(f"{self.version + 1}.json", payload)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"reopen the store at {self.root} and retry"
            ) from error
        self.version, self._tables, self._progress = self.version + 1, tables, progress
        self.layouts = layouts

    def _follow(
        self, table: str, layout: BucketLayout, manifest: _TableManifest
    ) -> BucketLayout:
        segments = {
            part: partial(self._scan, [part], manifest.schema)
            for part in manifest.parts
        }
        if manifest.upserts:
            # An upsert can modify rows in any folder, so the entire table must be copied.
            segments = {manifest.upserts[-1]: partial(self._rows, manifest)}
        return BucketedTable(self.spark, self.root, table, layout).follow(segments)

    def _apply(self, table: str, change: Change) -> _TableManifest:
        manifest = self._tables.get(table)
        write = partial(self._write, table, change.sorted_by)
        if manifest is None or isinstance(change, Replace):
            return _write_full_table(change.rows, write)
        df = _align_to_schema(change.rows, StructType.fromDDL(manifest.schema), table)
        if manifest.upserts and (
            isinstance(change, Append) or list(manifest.key) != list(change.key)
        ):
            # Compact first, or the pending upserts would also apply to rows written after them.
            manifest = _write_full_table(self._rows(manifest), write)
        if isinstance(change, Append):
            return self._append(manifest, df, write)
        if change.remove is not None:
            tombstones_df = change.remove.select(*change.key, lit(True).alias(_REMOVED))
            df = union_all([df, tombstones_df])
        return self._upsert(replace(manifest, key=change.key), df, write)

    def _append(
        self, manifest: _TableManifest, df: DataFrame, write: _Writer
    ) -> _TableManifest:
        parts = [*manifest.parts, write(df)]
        num_unmerged = manifest.unmerged_parts + 1
        if num_unmerged < APPENDS_PER_MERGE:
            return _TableManifest(manifest.schema, parts, num_unmerged)
        merged_part = write(self._scan(parts[-num_unmerged:], manifest.schema))
        return _TableManifest(manifest.schema, [*parts[:-num_unmerged], merged_part])

    def _upsert(
        self, manifest: _TableManifest, df: DataFrame, write: _Writer
    ) -> _TableManifest:
        updated = replace(manifest, upserts=[*manifest.upserts, write(df)])
        if len(updated.upserts) <= MAX_PENDING_UPSERTS:
            return updated
        get_size = Folder(self.spark, self.root).size
        upsert_sizes = list(map(get_size, updated.upserts))
        if sum(upsert_sizes) >= MAX_PENDING_SHARE * sum(map(get_size, updated.parts)):
            return _write_full_table(self._rows(updated), write)
        # Skip leading folders that are larger than all later ones combined, to limit write
        # amplification.
        start = 0
        while start < len(upsert_sizes) - 2 and upsert_sizes[start] > sum(
            upsert_sizes[start + 1 :]
        ):
            start += 1
        merged_part = write(
            _get_latest_changes(
                self._changes(updated.upserts[start:], updated.schema), updated.key
            )
        )
        return replace(updated, upserts=[*updated.upserts[:start], merged_part])

    def _write(self, table: str, sorted_by: str | None, df: DataFrame) -> str:
        part = f"{table}/{uuid.uuid4().hex}"
        (sorted_writer(df, sorted_by) if sorted_by else df.write).parquet(
            f"{self.root}/{part}"
        )
        return part

    def _scan(self, parts: Sequence[str], schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{part}" for part in parts)
        )

    def _changes(self, upserts: Sequence[str], schema: str) -> DataFrame:
        return union_all(
            self._scan([part], f"{schema}, {_REMOVED} boolean").withColumn(
                "_order", lit(order)
            )
            for order, part in enumerate(upserts)
        )

    def _rows(
        self, manifest: _TableManifest, matching: DataFrame | None = None
    ) -> DataFrame:
        base_df = _semi_join(self._scan(manifest.parts, manifest.schema), matching)
        if not manifest.upserts:
            return base_df
        changes_df = self._changes(manifest.upserts, manifest.schema)
        upserted_df = (
            _get_latest_changes(changes_df, manifest.key)
            .where(isnull(_REMOVED))
            .select(base_df.columns)
        )
        unchanged_df = base_df.join(changes_df, list(manifest.key), "left_anti").select(
            base_df.columns
        )
        return unchanged_df.unionByName(_semi_join(upserted_df, matching))


def _write_full_table(df: DataFrame, write: _Writer) -> _TableManifest:
    return _TableManifest(df.schema.toNullable().toDDL(), [write(df)])


def _get_latest_changes(changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change for each key. Key filters are still pushed down to the scan."""
    latest = max_by(struct(*changes_df.drop(*key, "_order").columns), "_order").alias(
        "row"
    )
    return changes_df.groupBy(*key).agg(latest).select(*key, "row.*")


def _semi_join(df: DataFrame, matching: DataFrame | None) -> DataFrame:
    if matching is None:
        return df
    return df.join(matching, matching.columns, "left_semi").select(df.columns)


def _align_to_schema(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    expected_dtypes = [(field.name, field.dataType.simpleString()) for field in schema]
    if sorted(df.dtypes) != sorted(expected_dtypes):
        raise ValueError(f"{table} has the columns {expected_dtypes}, not {df.dtypes}")
    return df.select(schema.names)
