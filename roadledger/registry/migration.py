"""Migrate an unvalidated legacy registry into new tables that enforce every validation rule.

The input is a directory with one subdirectory of delimited files per table. Each file has a
header, a `seq` that is unique within its table, and any subset of the table's columns in any order.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from roadledger.operators.frames import union_all
from roadledger.registry import imports, loaders, penalties
from roadledger.registry.intake import ACCEPTED, receipt_table, take_in
from roadledger.runtime.concurrency import run_concurrently
from roadledger.runtime.scratch import scratch_scope
from roadledger.schema import BAN, FINE, FINE_KIND, PENALTY_FEED, PERSON, TABLES, Table
from roadledger.sources.delimited import read_delimited_by_name
from roadledger.sources.store import Store


def migrate(store: Store, source_dir: str, line_end: str = "\n") -> None:
    """Truncate the store's six tables and load the files, parent tables first, in `seq` order.

    Missing columns get their defaults. Legacy ids are replaced with new ones, and automatic bans
    are numbered before manual bans. Rejected rows are quarantined. The migration is idempotent:
    a rerun starts from scratch and produces the same result.
    """

    def read_legacy_table(table: Table) -> DataFrame:
        path = f"{source_dir}/{table.name}"
        return read_delimited_by_name(
            store.spark, table.feed(), path, line_end, table.key
        )

    with scratch_scope():
        people_df, vehicles_df, registrations_df, thefts_df, fines_df, bans_df = (
            run_concurrently(
                store.spark, [partial(read_legacy_table, table) for table in TABLES]
            )
        )
        imports.create_tables(store)
        store.commit(
            penalties.init_scores(store.read(PERSON.name), store.read(FINE.name))
        )
        store.commit(loaders.admit_people(store, people_df))
        store.commit(loaders.admit_vehicles(store, vehicles_df))
        event_tasks = [
            partial(loaders.admit_registrations, store, registrations_df),
            partial(loaders.admit_thefts, store, thefts_df),
            partial(penalties.admit_penalties, store, _to_penalty_feed(fines_df)),
            partial(take_in, store, bans_df, BAN.feed(), store),
        ]
        registration_changes, theft_changes, fine_changes, validated_bans_df = (
            run_concurrently(store.spark, event_tasks)
        )
        store.commit(registration_changes | theft_changes | fine_changes)
        store.commit(
            loaders.accept_events(validated_bans_df, BAN, store.last_id(BAN.name))
        )


def read_outcomes(store: Store) -> DataFrame:
    """Return each migrated row's `table_name`, `seq`, `outcome`, `new_id` and, for people, `score`."""

    def read_table_outcomes(table: Table) -> DataFrame:
        receipts_df = store.read(
            receipt_table(PENALTY_FEED if table is FINE else table.feed())
        )
        if table is PERSON:
            accepted_df = receipts_df.where(col("outcome") == ACCEPTED).select(
                "seq", "person_id"
            )
            scores_df = accepted_df.join(store.read(penalties.SCORE_TABLE), "person_id")
            receipts_df = receipts_df.drop("score").join(
                scores_df.select("seq", "score"), "seq", "left"
            )
        new_id = col(table.key) if table.fields[0].generated else lit(None)
        return receipts_df.select(
            lit(table.name).alias("table_name"),
            "seq",
            loaders.normalize_outcome(),
            new_id.cast("long").alias("new_id"),
            *(["score"] if table is PERSON else []),
        )

    return union_all(map(read_table_outcomes, TABLES))


def _to_penalty_feed(fines_df: DataFrame) -> DataFrame:
    renamed_df = fines_df.withColumnsRenamed(
        {"points_validity": "duration", "fine_date": "penalty_date"}
    )
    return renamed_df.withColumn("kind", lit(FINE_KIND)).select(
        PENALTY_FEED.schema.names
    )
