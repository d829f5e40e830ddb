"""Streaming jobs that resolve and monitor plate requests.

A request may be redelivered at any time, so every job here tracks seen ids for deduplication.
That state is unbounded and is kept on disk.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnull,
    lit,
    make_dt_interval,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from roadledger.functions.dates import hour_start
from roadledger.operators.frames import union_all
from roadledger.operators.intervals import merge_intervals
from roadledger.operators.skew import salted_join
from roadledger.registry.plates import resolve_plate_requests, build_plate_directory
from roadledger.runtime.scratch import materialize
from roadledger.sources.keyed import KeyedLookupTable
from roadledger.sources.store import Append, Changes, Store, Upsert
from roadledger.streaming.sink import write_stream_to_store

ANSWERS_TABLE = "plate_answer"
HOURLY_TABLE = "hourly_lookups"
SESSIONS_TABLE = "lookup_session"

_SESSION_COLUMNS = ["officer_id", "started_at", "ended_at", "requests"]
_SESSION_SCHEMA = """
    officer_id string, started_at timestamp_ntz, ended_at timestamp_ntz, requests long, last_day int
"""


def answer_plates(
    requests: DataFrame,
    registration: DataFrame,
    vehicle: DataFrame,
    store: Store,
    **trigger: Any,
) -> StreamingQuery:
    """Append one answer per request, using a snapshot of the registrations at query start."""
    plate_lookup = KeyedLookupTable(
        build_plate_directory(registration, vehicle), "plate"
    )

    def build_changes(batch: DataFrame) -> Changes:
        return {
            ANSWERS_TABLE: Append(
                resolve_plate_requests(batch, plate_lookup.matching(batch))
            )
        }

    return write_stream_to_store(
        _deduplicate_requests(requests, "plate"),
        store,
        ANSWERS_TABLE,
        build_changes,
        trigger,
    )


def count_hourly(
    requests: DataFrame, registration: DataFrame, store: Store, **trigger: Any
) -> StreamingQuery:
    """Maintain hourly counts of all requests and of those that match no registered plate."""
    plates = registration.where(col("plate") != "").select("plate").distinct()
    plate_lookup = KeyedLookupTable(plates.withColumn("known", lit(True)), "plate")
    is_unknown = isnull("known")
    deduplicated = _deduplicate_requests(
        requests.dropna(subset="requested_at"), "requested_at", "plate"
    )

    def build_changes(batch: DataFrame) -> Changes:
        new_counts = materialize(
            salted_join(batch, plate_lookup.matching(batch), "plate", "left")
            .groupBy(hour_start(col("requested_at")).alias("hour_start"))
            .agg(
                count("*").alias("requests"),
                count_if(is_unknown).alias("unknown_plates"),
            )
        )
        stored_counts = store.read_or_empty(
            HOURLY_TABLE, new_counts.schema, matching=new_counts.select("hour_start")
        )
        by_hour = union_all([new_counts, stored_counts]).groupBy("hour_start")
        totals = by_hour.agg(
            *(F.sum(name).alias(name) for name in ("requests", "unknown_plates"))
        )
        return {HOURLY_TABLE: Upsert(totals, ["hour_start"])}

    return write_stream_to_store(
        deduplicated, store, HOURLY_TABLE, build_changes, trigger
    )


def group_sessions(
    requests: DataFrame, store: Store, gap_minutes: int = 30, **trigger: Any
) -> StreamingQuery:
    """Sessionize each officer's lookups into roadside checks, split by gaps over `gap_minutes`.

    A late request may extend a session or bridge two. Each batch is therefore merged with the
    stored sessions within the gap of its time range, and superseded sessions are deleted. Sessions
    are keyed and sorted by `last_day`, so reads skip those that ended before the batch's days.
    """
    gap = make_dt_interval(mins=lit(gap_minutes))
    since = F.min("requested_at") - gap
    until = F.max("requested_at") + gap
    session_key = ["last_day", "officer_id", "started_at"]
    deduplicated = _deduplicate_requests(
        requests, "officer_id", "requested_at"
    ).dropna()

    def build_changes(batch: DataFrame) -> Changes:
        first_day = batch.agg(_day_number(since)).first()[0]
        stored = store.read_or_empty(SESSIONS_TABLE, _SESSION_SCHEMA)
        time_bounds = batch.groupBy("officer_id").agg(
            since.alias("since"), until.alias("until")
        )
        overlapping = materialize(
            salted_join(
                stored.where(col("last_day") >= first_day), time_bounds, "officer_id"
            )
            .where(
                (col("ended_at") >= col("since")) & (col("started_at") <= col("until"))
            )
            .select(stored.columns)
        )
        new_intervals = batch.select(
            "officer_id", "requested_at", "requested_at", lit(1)
        )
        intervals = (
            overlapping.drop("last_day")
            .union(new_intervals)
            .toDF("officer_id", "first", "last", "weight")
        )
        sessions = merge_intervals(intervals, "officer_id", gap).toDF(*_SESSION_COLUMNS)
        merged = materialize(
            sessions.withColumn("last_day", _day_number(col("ended_at")))
        )
        superseded = overlapping.join(merged, session_key, "left_anti")
        return {
            SESSIONS_TABLE: Upsert(
                merged, session_key, superseded, sorted_by="last_day"
            )
        }

    return write_stream_to_store(
        deduplicated, store, SESSIONS_TABLE, build_changes, trigger
    )


def read_sessions(store: Store) -> DataFrame:
    """Return all stored sessions, including those that are still open."""
    return store.read_or_empty(SESSIONS_TABLE, _SESSION_SCHEMA).select(_SESSION_COLUMNS)


def _day_number(timestamp: Column) -> Column:
    """Return days since the epoch. Spark doesn't push `timestamp_ntz` filters down to Parquet."""
    return unix_date(timestamp.cast("date"))


def _deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Emit each request once, in the micro-batch where it first appears.

    Streaming `dropDuplicates` would send all copies of a request to one task, whereas an aggregate
    combines them before the shuffle. In a stream, `current_timestamp` is the micro-batch timestamp.
    """
    timestamped = requests.withColumn("batch_time", current_timestamp())
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    return (
        timestamped.groupBy("request_id", *columns)
        .agg(is_new)
        .where("is_new")
        .drop("is_new")
    )
