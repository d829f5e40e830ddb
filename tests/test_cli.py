import shutil
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from roadledger import cli
from roadledger.plans.loading_sql import INGEST_FINES
from roadledger.plans.reports import never_fined
from roadledger.plans.scores import automatic_bans, points_in_force
from roadledger.runtime.concurrency import run_concurrently
from roadledger.schema import RELATIONS, TABLES, VEHICLE_FEED
from roadledger.sources.delimited import write_delimited
from roadledger.sources.store import Store
from roadledger.sources.tables import read_tables
from roadledger.streaming.launch import STREAM_JOBS
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.datasets import to_arrow_table, to_feed_rows, vehicle


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda job: spark)


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[1] for line in lines] == [*cli.discover_jobs(), *STREAM_JOBS]
    assert all(line.endswith(".") for line in lines)


def test_run_prints_result(empty_dir, capsys):
    cli.main(["run", "recovered_percentage", empty_dir])
    assert "Žiadne vozidlá neboli ukradnuté" in capsys.readouterr().out


def test_run_passes_settings_and_saves_result(spark, small_dir, tmp_path):
    settings = ["threshold=20", f"output_dir={tmp_path}/store"]
    cli.main(
        ["run", "automatic_bans", small_dir, *settings, "--save", f"{tmp_path}/saved"]
    )
    expected = automatic_bans(spark, small_dir, threshold=20)
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/saved"), expected)
    assert_rows_equal(Store(spark, f"{tmp_path}/store").read("automatic_ban"), expected)


def test_sql_exposes_tables_without_passwords(spark, small_dir, tmp_path):
    query = "SELECT * FROM person WHERE NOT EXISTS (SELECT 1 FROM fine WHERE driver_id = person_id)"
    cli.main(["sql", small_dir, query, "--save", f"{tmp_path}/saved"])
    saved = spark.read.parquet(f"{tmp_path}/saved")
    expected = never_fined(spark, small_dir)
    assert "password" not in saved.columns
    assert_rows_equal(saved.select(expected.columns), expected)


def test_explain_prints_query_plan(small_dir, capsys):
    cli.main(["run", "never_fined", small_dir, "--explain"])
    assert "LeftAnti" in capsys.readouterr().out


@pytest.fixture
def inbox(small_dir, tmp_path):
    for table in RELATIONS:
        (tmp_path / "inbox" / table).mkdir(parents=True)
        shutil.copy(f"{small_dir}/{table}.parquet", tmp_path / "inbox" / table)
    return tmp_path / "inbox"


def test_all_streaming_jobs_run_against_rebuilt_store(
    spark, small_dir, inbox, tmp_path
):
    root = str(tmp_path / "store")
    cli.main(["run", "rebuild_and_publish", small_dir, f"output_dir={root}"])
    rebuilt_store = Store(spark, root)
    owner_id = rebuilt_store.read("person").first().person_id
    duplicate_rows = to_feed_rows([vehicle(1, owner_id=owner_id)] * 2, first_seq=2**60)
    pq.write_table(
        to_arrow_table(duplicate_rows, VEHICLE_FEED.schema),
        inbox / "vehicle_feed" / "new.parquet",
    )
    for job in STREAM_JOBS:
        cli.main(["stream", job, small_dir, str(inbox), root])

    store = Store(spark, root)
    receipts = store.read("vehicle_feed_receipt").where(f"seq >= {2**60}")
    assert_rows_equal(
        receipts.select("seq", "outcome"),
        [(2**60, "accepted"), (2**60 + 1, "duplicate")],
    )
    for name in (table.name for table in TABLES):
        assert store.read(name).count() == rebuilt_store.read(name).count() + (
            name == "vehicle"
        )


def test_create_append_and_import_tables(spark, small_dir, tmp_path):
    root, batch_dir, delimited_dir = (
        str(tmp_path / name) for name in ("store", "batch", "files")
    )
    people, feed = read_tables(spark, small_dir, "person", "theft_feed")
    people.select("last_name", "person_id").write.parquet(batch_dir)
    write_delimited(feed, delimited_dir)
    cli.main(["run", "create_tables", root])
    cli.main(
        [
            "run",
            "append_files",
            root,
            "table=person",
            f"paths={batch_dir}",
            f"paths={batch_dir}",
        ]
    )
    cli.main(["run", "import_files", root, "feed=theft_feed", f"path={delimited_dir}"])

    store = Store(spark, root)
    assert all(store.read(table.name).schema == table.schema for table in TABLES)
    assert_rows_equal(
        store.read("person").groupBy("score").count(), [(0, 2 * people.count())]
    )
    assert store.read("theft_feed_import").count() == feed.count()


def test_all_streaming_jobs_process_available_input(spark, small_dir, inbox, tmp_path):
    commands = [
        ["stream", job, small_dir, str(inbox), f"{tmp_path}/{job}"]
        for job in STREAM_JOBS
    ]
    run_concurrently(spark, [partial(cli.main, command) for command in commands])

    assert all(
        list((tmp_path / job).glob("_streams/*/commits/0")) for job in STREAM_JOBS
    )
    receipts = Store(spark, f"{tmp_path}/ingest_penalties").read("penalty_feed_receipt")
    assert_matches_sql(receipts, small_dir, INGEST_FINES)


def test_settings_are_parsed_to_declared_types():
    assert cli.parse_settings(points_in_force, ["as_of=2020-02-29"]) == {
        "as_of": date(2020, 2, 29)
    }


@pytest.mark.parametrize("setting", ["colour=red", "threshold=many"])
def test_invalid_setting_raises_usage_error(setting):
    with pytest.raises(SystemExit):
        cli.main(["run", "automatic_bans", "nowhere", setting])


def test_missing_setting_raises_usage_error():
    with pytest.raises(SystemExit):
        cli.main(["run", "officer_thefts", "nowhere"])
