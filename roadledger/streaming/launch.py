"""Launch streaming jobs from directory paths, as the CLI does."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from roadledger.schema import FEEDS, RELATIONS, TABLES
from roadledger.sources.tables import (
    DataFolder,
    OverlaySource,
    read_stream,
    open_working_copy,
)
from roadledger.streaming import intake, live, lookups, penalties, thefts, vehicles


@dataclass(frozen=True)
class StreamJob:
    """A streaming job and its table dependencies, listed in argument order.

    Attributes:
        arriving: Tables read as streams.
        static: Tables read as a snapshot when the job starts.
        extends: Tables the job adds rows to. They are copied into the store on the first run.
        checks_parents: Whether the job validates foreign keys.
    """

    function: Callable[..., StreamingQuery]
    arriving: Sequence[str]
    static: Sequence[str] = ()
    extends: Sequence[str] = ()
    checks_parents: bool = False

    def start(
        self,
        spark: SparkSession,
        data_dir: str,
        inbox: str,
        output_dir: str,
        **trigger: Any,
    ) -> StreamingQuery:
        """Start or resume the job on the Parquet files that arrive in `inbox/<table>`."""
        source = DataFolder(spark, data_dir)
        store = open_working_copy(source, output_dir, *self.extends)
        tables = OverlaySource(store, source)
        streams = [
            read_stream(spark, RELATIONS[name], f"{inbox}/{name}")
            for name in self.arriving
        ]
        kwargs = {"parents": tables} if self.checks_parents else {}
        return self.function(
            *streams, *map(tables.read, self.static), store, **kwargs, **trigger
        )


STREAM_JOBS = {
    job.function.__name__: job
    for job in (
        StreamJob(intake.ingest_people, ["person_feed"], extends=["person"]),
        StreamJob(
            vehicles.merge_vehicles,
            ["vehicle_feed"],
            extends=["vehicle"],
            checks_parents=True,
        ),
        StreamJob(
            intake.ingest_registrations,
            ["registration_feed"],
            extends=["registration"],
            checks_parents=True,
        ),
        StreamJob(
            intake.ingest_thefts, ["theft_feed"], extends=["theft"], checks_parents=True
        ),
        StreamJob(
            intake.ingest_penalties,
            ["penalty_feed"],
            extends=["fine", "ban"],
            checks_parents=True,
        ),
        StreamJob(
            live.keep_registry_current,
            [feed.name for feed in FEEDS],
            extends=[table.name for table in TABLES],
        ),
        StreamJob(penalties.keep_driver_scores, ["fine"], static=["person"]),
        StreamJob(penalties.issue_bans, ["fine"], static=["person"]),
        StreamJob(thefts.keep_theft_stats, ["theft"], static=["person"]),
        StreamJob(
            thefts.alert_stolen_plates,
            ["plate_request", "theft"],
            static=["registration"],
        ),
        StreamJob(
            lookups.answer_plates, ["plate_request"], static=["registration", "vehicle"]
        ),
        StreamJob(lookups.count_hourly, ["plate_request"], static=["registration"]),
        StreamJob(lookups.group_sessions, ["plate_request"]),
    )
}
