"""Load jobs for individual feeds.

Each load writes to the store at `output_dir`, copying the target table into it on the first run.
Loads are idempotent, return their receipts and write rejected rows to a quarantine table. See
`roadledger.registry.intake`.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from roadledger.operators.frames import concat_matching_names
from roadledger.operators.identity import assign_ids
from roadledger.registry import loaders, quarantine
from roadledger.registry.intake import receipt_table
from roadledger.registry.penalties import SCORE_TABLE, admit_penalties, init_scores
from roadledger.registry.validation import cast_failed, cast_field, screen, sound_rows
from roadledger.runtime.concurrency import run_concurrently
from roadledger.runtime.scratch import scratch_scope
from roadledger.schema import (
    DEFAULT_MARKER,
    PENALTY_FEED,
    PERSON,
    PERSON_FEED,
    REGISTRATION,
    REGISTRATION_FEED,
    TABLES,
    THEFT,
    THEFT_FEED,
    VEHICLE,
    VEHICLE_FEED,
    Table,
)
from roadledger.sources.store import Replace, Store
from roadledger.sources.tables import (
    DataFolder,
    OverlaySource,
    TableSource,
    open_output_store,
    read_table,
    open_working_copy,
)


def load_people(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new people, enforcing unique birth numbers and badge numbers.

    Outcomes match those of sequential row-by-row inserts: `invalid`, `duplicate_id`,
    `duplicate_badge` or `accepted`.
    """
    return _load_into_store(spark, data_dir, output_dir, PERSON).read(
        receipt_table(PERSON_FEED)
    )


def load_vehicles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new vehicles with known owners, keeping the first valid row per VIN."""
    return _load_into_store(spark, data_dir, output_dir, VEHICLE).read(
        receipt_table(VEHICLE_FEED)
    )


def load_registrations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new registrations, continuing the existing ID sequence in arrival order."""
    return _load_into_store(spark, data_dir, output_dir, REGISTRATION).read(
        receipt_table(REGISTRATION_FEED)
    )


def load_thefts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load new theft reports, continuing the existing ID sequence in arrival order."""
    return _load_into_store(spark, data_dir, output_dir, THEFT).read(
        receipt_table(THEFT_FEED)
    )


def thefts_after_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feed's valid theft reports and return the full theft table."""
    return _load_into_store(spark, data_dir, output_dir, THEFT).read("theft")


def ingest_fines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply new fines and manual bans, updating fines, scores and bans in a single commit.

    Each receipt contains the `fine_id` and `score_after` of an accepted fine, and the `ban_id` of a
    manual ban or of the automatic ban that the fine triggered.
    """
    source = DataFolder(spark, data_dir)
    store = open_working_copy(source, output_dir, "fine", "ban")
    tables = OverlaySource(store, source)
    _init_scores_if_missing(store, tables)
    with scratch_scope():
        store.commit(admit_penalties(store, source.read("penalty_feed"), tables))
    return store.read(receipt_table(PENALTY_FEED))


def load_then_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all five feeds, events first, then retry orphan rows whose parent records now exist.

    Fines and theft reports are applied immediately, without waiting for new people and vehicles.
    Returns one row per insert quarantined as an orphan; see `roadledger.registry.quarantine`.

    In this order no feed reads rows added by another, so all five are validated concurrently.
    """
    source = DataFolder(spark, data_dir)
    store = open_working_copy(source, output_dir, *(table.name for table in TABLES))
    _init_scores_if_missing(store, store)
    load_tasks = [partial(admit_penalties, store, source.read(PENALTY_FEED.name))]
    for table in (THEFT, REGISTRATION, VEHICLE, PERSON):
        load_tasks.append(partial(loaders.admit_feed, store, source, table))
    with scratch_scope():
        penalties, thefts, registrations, vehicles, people = run_concurrently(
            spark, load_tasks
        )
        store.commit(penalties | thefts | registrations | vehicles)
        # Penalties and people both update scores, and a commit allows only one change per table.
        if people:
            store.commit(people)
    quarantine.release_orphans(store)
    return quarantine.get_retry_outcomes(store)


def replace_thefts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the theft table with the feed's valid rows, treating the feed as a full extract."""
    source = DataFolder(spark, data_dir)
    store = open_output_store(spark, output_dir)
    extract = source.read("theft_feed")
    with scratch_scope():
        store.commit(
            loaders.replace_events(extract, THEFT, OverlaySource(store, source))
        )
    return store.read(THEFT.name)


def replace_vehicles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fully refresh the vehicle table from the feed. Existing rows cause no key conflicts."""
    source = DataFolder(spark, data_dir)
    store = open_working_copy(source, output_dir, "vehicle")
    validated = screen(
        source.read("vehicle_feed"), VEHICLE_FEED, OverlaySource(store, source)
    )
    extract = loaders.deduplicate_by_vin(sound_rows(validated, VEHICLE_FEED))
    store.commit({"vehicle": Replace(extract.select(VEHICLE.columns))})
    return store.read("vehicle")


def convert_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the person feed's date and numeric columns, listing the failed casts for each row."""
    fields = [
        PERSON_FEED.field(name) for name in ("birth_date", "score", "badge_number")
    ]
    failed_columns = concat_matching_names(
        {field.name: cast_failed(field) for field in fields}
    )
    typed_columns = [cast_field(field).alias(field.name) for field in fields]
    feed = read_table(spark, data_dir, "person_feed")
    return feed.select(
        "seq", *typed_columns, failed_columns.alias("failed_columns")
    ).distinct()


def opening_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each incoming person's initial score. Omitted scores default to 0; nulls stay null."""
    score = cast_field(PERSON_FEED.field("score")).alias("score")
    is_defaulted = col("score").eqNullSafe(DEFAULT_MARKER).alias("defaulted")
    feed = read_table(spark, data_dir, "person_feed")
    return feed.select("seq", "person_id", score, is_defaulted).distinct()


def fine_serial_numbers(
    spark: SparkSession, data_dir: str, after: int = 0
) -> DataFrame:
    """Assign gapless serial numbers to all fines in arrival order, starting at `after` + 1."""
    fine = read_table(spark, data_dir, "fine").select("fine_id", "driver_id")
    return assign_ids(fine, "fine_id", {"serial_number": after})


def _load_into_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: Table
) -> Store:
    source = DataFolder(spark, data_dir)
    store = open_working_copy(source, output_dir, table.name)
    loaders.load_feed(store, source, table)
    return store


def _init_scores_if_missing(store: Store, tables: TableSource) -> None:
    if SCORE_TABLE not in store:
        store.commit(init_scores(tables.read("person"), tables.read("fine")))
