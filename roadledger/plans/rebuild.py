"""Rebuild the full registry from the stored tables and all feeds, and publish its reports.

The rebuild runs as a sequence of stages, each committing its tables together with its stage number
as a checkpoint. An interrupted rebuild resumes after the last committed stage if its input is
unchanged. Any other run restarts from the input, so the same input always yields the same tables.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, explode, isnotnull, isnull, lit

from roadledger.operators.frames import union_all
from roadledger.registry import imports, loaders, penalties, reports
from roadledger.registry.intake import ACCEPTED, quarantine_table, receipt_table
from roadledger.registry.plates import resolve_plate_requests, build_plate_directory
from roadledger.registry.summaries import SNAPSHOT_TABLE, take_snapshot
from roadledger.runtime.concurrency import run_concurrently
from roadledger.runtime.scratch import scratch_scope
from roadledger.schema import BAN, BAN_CAUSE, BAN_KIND, FINE, PENALTY_FEED, TABLES
from roadledger.sources.store import Changes, Drop, Replace, Store
from roadledger.sources.tables import DataFolder, open_output_store

# Steps within a stage write to different tables and are independent of each other.
Stage = Sequence[Callable[[Store, DataFolder], Changes]]

_PROGRESS = "rebuild"
_INPUT = "rebuild_input"

# Maps each published report to its function and input tables.
REPORTS = {
    "registrations_after_year": (
        reports.registrations_after_year,
        "vehicle",
        "registration",
    ),
    "unrecovered_thefts": (reports.unrecovered_thefts, "vehicle", "theft"),
    "banned_owners": (reports.banned_owners, "person", "vehicle", "ban"),
    "vehicles_per_owner": (reports.vehicles_per_owner, "person", "vehicle"),
    "officer_theft_stats": (reports.officer_theft_stats, "person", "theft"),
    "never_fined": (reports.never_fined, "person", "fine"),
    "department_vehicle_owners": (
        reports.department_vehicle_owners,
        "person",
        "vehicle",
    ),
    "recovered_percentage": (reports.recovered_percentage, "theft"),
}
PLATE_ANSWERS_TABLE = "find_vehicle_by_plate"
PUBLISHED_TABLES = (*REPORTS, PLATE_ANSWERS_TABLE, SNAPSHOT_TABLE)


def load_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reset the six tables, load all feeds in dependency order, and return reconciliation counts.

    For each table, `final_rows` is the sum of the stored, accepted and automatic rows. A rejected
    penalty is counted under `ban` if that is its kind, and under `fine` otherwise.
    """
    source = DataFolder(spark, data_dir)
    store = open_output_store(spark, output_dir)
    run_pending_stages(store, source, LOAD_STAGES)
    return _count_rows_by_origin(store, source)


def rebuild_and_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the full registry, then publish its reports, plate lookups and snapshot in one commit.

    Returns the row count of each published output.
    """
    source = DataFolder(spark, data_dir)
    store = open_output_store(spark, output_dir)
    run_pending_stages(store, source, (*LOAD_STAGES, [_publish]))
    outputs = {name: name for name in (*REPORTS, PLATE_ANSWERS_TABLE)}
    return union_all(
        store.read(table).agg(
            lit(name).alias("output_name"), count("*").alias("row_count")
        )
        for name, table in (outputs | {"snapshot_create": SNAPSHOT_TABLE}).items()
    )


def run_pending_stages(
    store: Store, source: DataFolder, stages: Sequence[Stage]
) -> None:
    """Run the stages that the store's current rebuild hasn't committed yet."""
    if store.root == source.path:
        raise ValueError(
            "a rebuild starts from its input every time, so it must write elsewhere"
        )
    fingerprint = source.fingerprint()
    num_completed = (
        store.progress(_PROGRESS) % len(stages)
        if store.progress(_INPUT) == fingerprint
        else 0
    )
    for stage_number, stage in enumerate(
        stages[num_completed:], start=num_completed + 1
    ):
        with scratch_scope():
            changes = run_concurrently(
                store.spark, [partial(step, store, source) for step in stage]
            )
            store.commit(
                ChainMap(*changes),
                {_PROGRESS: stage_number % len(stages), _INPUT: fingerprint},
            )


def _reset_tables(store: Store, source: DataFolder) -> Changes:
    drops = imports.drop_loader_state() | {table: Drop() for table in PUBLISHED_TABLES}
    return drops | {
        table.name: Replace(source.read_entered(table.name)) for table in TABLES
    }


def _load_people(store: Store, source: DataFolder) -> Changes:
    return loaders.admit_people(store, source.read("person_feed"))


def _load_vehicles(store: Store, source: DataFolder) -> Changes:
    return loaders.admit_vehicles(store, source.read("vehicle_feed"))


def _load_registrations(store: Store, source: DataFolder) -> Changes:
    return loaders.admit_registrations(store, source.read("registration_feed"))


def _load_thefts(store: Store, source: DataFolder) -> Changes:
    return loaders.admit_thefts(store, source.read("theft_feed"))


def _apply_stored_fines(store: Store, source: DataFolder) -> Changes:
    return penalties.apply_stored_fines(store)


def _load_penalties(store: Store, source: DataFolder) -> Changes:
    return penalties.admit_penalties(store, source.read("penalty_feed"))


def _publish(store: Store, source: DataFolder) -> Changes:
    changes = take_snapshot(store.read("theft"))
    for name, (report_fn, *input_tables) in REPORTS.items():
        changes[name] = Replace(report_fn(*map(store.read, input_tables)))
    plate_lookup_df = build_plate_directory(
        store.read("registration"), store.read("vehicle")
    )
    changes[PLATE_ANSWERS_TABLE] = Replace(
        resolve_plate_requests(source.read("plate_request"), plate_lookup_df)
    )
    return changes


LOAD_STAGES = (
    [_reset_tables],
    [_load_people],
    [_load_vehicles, _apply_stored_fines],
    [_load_registrations, _load_thefts, _load_penalties],
)


def _count_rows_by_origin(store: Store, source: DataFolder) -> DataFrame:
    """Count each table's rows by origin. Each metric is computed independently."""
    accepted_df = store.read(receipt_table(PENALTY_FEED)).where(
        col("outcome") == ACCEPTED
    )
    rejected_df = store.read(quarantine_table(PENALTY_FEED))
    is_ban = col("kind").eqNullSafe(BAN_KIND)
    metric_inputs = {
        (FINE.name, "accepted_rows"): accepted_df.where(isnotnull("fine_id")),
        (FINE.name, "rejected_rows"): rejected_df.where(~is_ban),
        (BAN.name, "accepted_rows"): accepted_df.where(isnull("fine_id")),
        (BAN.name, "rejected_rows"): rejected_df.where(is_ban),
        (BAN.name, "automatic_rows"): store.read(BAN_CAUSE.name),
    }
    for table in TABLES:
        metric_inputs[table.name, "stored_rows"] = source.read_entered(table.name)
        metric_inputs[table.name, "final_rows"] = store.read(table.name)
        if table not in (FINE, BAN):
            receipts_df = store.read(receipt_table(table.feed()))
            metric_inputs[table.name, "accepted_rows"] = receipts_df.where(
                col("outcome") == ACCEPTED
            )
            metric_inputs[table.name, "rejected_rows"] = store.read(
                quarantine_table(table.feed())
            )

    labelled_df = union_all(
        df.select(lit(table).alias("table_name"), lit(metric).alias("figure"))
        for (table, metric), df in metric_inputs.items()
    )
    # Ensure that empty tables still appear in the output.
    table_names_df = store.spark.range(1).select(
        explode(lit([table.name for table in TABLES])).alias("table_name")
    )
    metrics = (
        "stored_rows",
        "accepted_rows",
        "rejected_rows",
        "automatic_rows",
        "final_rows",
    )
    count_exprs = [
        count_if(col("figure") == metric).alias(metric) for metric in metrics
    ]
    return (
        union_all([labelled_df, table_names_df]).groupBy("table_name").agg(*count_exprs)
    )
