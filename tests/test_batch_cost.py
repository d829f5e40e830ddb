"""Check that the bytes read by a small micro-batch stay roughly constant as history grows."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, concat, lit

from roadledger.runtime.session import temporary_settings
from roadledger.schema import FEEDS, PLATE_REQUEST, TABLES
from roadledger.sources.store import Store
from roadledger.sources.tables import DataFolder, read_stream, open_working_copy
from roadledger.streaming import live, lookups, thefts
from tests.compare import assert_rows_equal
from tests.datasets import to_feed_rows, fine, penalty, person, theft, write_tables
from tests.test_streaming import Inbox, run_until_caught_up, request


@pytest.fixture(autouse=True)
def no_read_ahead(spark):
    """Shrink the read buffer, since 64 kB per seek would read most of a small file for any query."""
    sc = spark.sparkContext
    local_fs = sc._jvm.org.apache.hadoop.fs.FileSystem.getLocal(
        sc._jsc.hadoopConfiguration()
    )
    original_size = local_fs.getConf().get("io.file.buffer.size")
    local_fs.getConf().set("io.file.buffer.size", "512")
    yield
    local_fs.getConf().set("io.file.buffer.size", original_size)


def bytes_read(spark):
    """Return the total bytes this local Spark application has read from files so far."""
    fs_stats = (
        spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )
    return sum(stats.getBytesRead() for stats in fs_stats)


def measure_small_batch_cost(spark, work_dir, history, start_query):
    work_dir.mkdir()
    store = Store(spark, str(work_dir / "store"))
    requests = Inbox(store, "plate_request")
    reports = Inbox(store, "theft")
    requests.deliver(
        [request(n, f"P{n}", 40 * n, f"officer {n % 7}") for n in range(history)]
    )
    reports.deliver([theft(n, vin=f"V{n}") for n in range(0, history, 2)])
    query = start_query(requests.stream, reports.stream, store, history)
    try:
        query.processAllAvailable()
        bytes_before = bytes_read(spark)
        requests.deliver([request(history, "P2", 40 * history, "officer 1")])
        query.processAllAvailable()
        return bytes_read(spark) - bytes_before
    finally:
        query.stop()


def alerts(requests, reports, store, history):
    registration = store.spark.range(history).select(
        col("id").alias("registration_id"),
        concat(lit("V"), "id").alias("vin"),
        concat(lit("P"), "id").alias("plate"),
        lit(date(2020, 1, 1)).alias("registration_date"),
    )
    return thefts.alert_stolen_plates(requests, reports, registration, store)


def sessions(requests, reports, store, history):
    return lookups.group_sessions(requests, store)


@pytest.mark.parametrize("start", [alerts, sessions])
def test_10x_history_reads_less_than_2x_bytes(spark, tmp_path, start):
    # Vectored reads would bypass the file system's counters.
    with temporary_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        short_history_bytes, long_history_bytes = (
            measure_small_batch_cost(spark, tmp_path / str(n), n, start)
            for n in (8000, 80_000)
        )
    assert long_history_bytes < 2 * short_history_bytes


def measure_plate_batch_cost(spark, work_dir, history):
    """Return bytes read and stored for a batch of 1,000 thefts and 1,000 lookups of known plates."""
    store = Store(spark, str(work_dir / "store"))

    def write_requests(start_id, end_id):
        spark.range(start_id, end_id).selectExpr(
            "id AS request_id",
            "concat('officer ', id % 7) AS officer_id",
            "TIMESTAMP_NTZ '2024-06-01 12:00:00' AS requested_at",
            f"concat('P', id % {history // 2}) AS plate",
        ).write.parquet(str(work_dir / "requests" / str(start_id)))

    def run_and_measure():
        stream = read_stream(spark, PLATE_REQUEST, str(work_dir / "requests"))
        query = alerts(stream, reports.stream, store, 2000)
        query.processAllAvailable()
        query.stop()
        return bytes_read(spark)

    write_requests(0, history)
    reports = Inbox(store, "theft")
    bytes_before = run_and_measure()
    write_requests(history + 500, history + 1500)
    reports.deliver([theft(n, vin=f"V{n}") for n in range(1000)])
    batch_bytes = run_and_measure() - bytes_before
    assert store.read(thefts.ALERTS_TABLE).count() == 2 * 1000 + 500
    return batch_bytes, sum(
        file.stat().st_size for file in work_dir.glob("store/*/*/*.parquet")
    )


def test_1000_plate_batch_reads_smaller_fraction_of_sightings_as_history_grows(
    spark, tmp_path
):
    with temporary_settings(spark, {"parquet.hadoop.vectored.io.enabled": "false"}):
        (short_history_bytes, _), (long_history_bytes, stored_bytes) = (
            measure_plate_batch_cost(spark, tmp_path / str(n), n)
            for n in (400_000, 4_000_000)
        )
    # Page reads stay roughly constant. The page index cost grows until row groups outnumber keys.
    assert (
        long_history_bytes < 2.2 * short_history_bytes
        and long_history_bytes < stored_bytes / 7
    )


def test_live_registry_does_not_reread_historical_fines(spark, tmp_path):
    initial_tables = {
        "person": [person(0)],
        "fine": [fine(1, 0, 3), fine(2, 7, 4), fine(9, 7, 5)],
    }
    source = DataFolder(spark, write_tables(tmp_path / "data", **initial_tables))
    store = open_working_copy(
        source, str(tmp_path / "store"), *(table.name for table in TABLES)
    )
    (old_fines_dir,) = store.folders("fine")
    inboxes = {feed.name: Inbox(store, feed.name) for feed in FEEDS}
    streams = [inbox.stream for inbox in inboxes.values()]
    inboxes["penalty_feed"].deliver(to_feed_rows([penalty(0, 1)]))
    store = run_until_caught_up(live.keep_registry_current, *streams, store=store)

    for file in Path(old_fines_dir).glob("*.parquet"):
        file.write_bytes(b"not parquet")
    inboxes["person_feed"].deliver(to_feed_rows([person(7, score=1)], first_seq=2))
    inboxes["penalty_feed"].deliver(
        to_feed_rows([penalty(7, 2), penalty(0, 1)], first_seq=3)
    )
    store = run_until_caught_up(live.keep_registry_current, *streams, store=store)
    fines = live.read_outcomes(store).where("feed = 'penalty_feed'")
    assert_rows_equal(
        fines.select("seq", "new_id", "score_after"),
        [(1, 10, 4), (3, 11, 12), (4, 12, 5)],
    )
