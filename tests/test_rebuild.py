"""Compare the full rebuild with the same loads run table by table in DuckDB."""

import pytest

from roadledger.plans import (
    loading_sql,
    rebuild,
    reports,
    reports_sql,
    scores_sql,
    storage_sql,
)
from roadledger.registry import validation_sql
from roadledger.schema import TABLES
from roadledger.sources.store import Replace, Store
from roadledger.sources.tables import DataFolder, read_table, open_working_copy
from tests.compare import assert_rows_equal, connect, rows_of
from tests.datasets import person, write_tables

NEW_ROWS = {
    "person": f"""
        SELECT DISTINCT l.person_id, first_name, last_name, l.birth_date, address, email, password,
            nullif(licence_classes, ''), l.score, l.badge_number, nullif(officer_rank, ''),
            nullif(department, ''), person_type
        FROM ({loading_sql.LOAD_PEOPLE}) l JOIN person_feed USING (seq)
        WHERE outcome = 'accepted'""",
    "vehicle": f"FROM ({loading_sql.REPLACE_VEHICLES}) ANTI JOIN vehicle USING (vin)",
    "registration": f"""
        SELECT DISTINCT registration_id, vin, officer_id, owner_id, l.registration_date, l.plate
        FROM ({loading_sql.LOAD_REGISTRATIONS}) l JOIN registration_feed USING (seq)
        WHERE outcome = 'accepted'""",
    "theft": f"FROM ({loading_sql.THEFTS_AFTER_LOAD}) ANTI JOIN theft USING (theft_id)",
    "ban": f"""
        SELECT (SELECT max(ban_id) FROM ban) + row_number() OVER (ORDER BY fine_id),
            * EXCLUDE (fine_id)
        FROM ({scores_sql.AUTOMATIC_BANS})""",
}

APPLY_PENALTIES = f"""
CREATE TABLE applied AS WITH {validation_sql.CHECKED_PENALTY}
    FROM ({loading_sql.INGEST_FINES}) JOIN checked_penalty USING (seq);
INSERT INTO fine
    SELECT fine_id, driver_id, officer_id, reason, points_value, duration_value, date_value, place
    FROM applied WHERE fine_id IS NOT NULL;
INSERT INTO ban
    SELECT ban_id, driver_id, officer_id, if(kind = 'ban', reason, 'príliš vysoké skóre vodiča'),
        duration_value, date_value
    FROM applied WHERE ban_id IS NOT NULL"""


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@pytest.fixture(scope="module")
def expected(awkward_dir):
    """Yield a function that runs SQL against the expected post-load registry and returns rows."""
    with connect(awkward_dir) as connection:
        for table in TABLES:
            connection.sql(
                f"CREATE TABLE copied AS FROM {table.name}; DROP VIEW {table.name}"
            )
            connection.sql(f"ALTER TABLE copied RENAME TO {table.name}")
        for table, query in NEW_ROWS.items():
            connection.sql(f"INSERT INTO {table} {query}")
        connection.sql(APPLY_PENALTIES)
        yield lambda sql: connection.sql(sql).fetchall()


@pytest.fixture(scope="module")
def rebuilt(spark, awkward_dir, tmp_path_factory):
    """Return the store and summary of a rebuild that crashed and resumed after each load stage."""
    output_dir = str(tmp_path_factory.mktemp("rebuilt"))
    original_commit = Store.commit

    def commit_and_crash(store, *args):
        original_commit(store, *args)
        raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "commit", commit_and_crash)
        for _ in rebuild.LOAD_STAGES:
            with pytest.raises(SimulatedCrash):
                rebuild.rebuild_and_publish(spark, awkward_dir, output_dir)
    summary_df = rebuild.rebuild_and_publish(spark, awkward_dir, output_dir)
    return Store(spark, output_dir), dict(rows_of(summary_df))


def test_resume_skips_committed_stages(rebuilt):
    store, _ = rebuilt
    assert store.version == len(rebuild.LOAD_STAGES) + 1


@pytest.mark.parametrize("table", TABLES, ids=lambda table: table.name)
def test_tables_match_reference(rebuilt, expected, table):
    store, _ = rebuilt
    assert store.read(table.name).schema == table.schema
    assert_rows_equal(store.read(table.name), expected(f"FROM {table.name}"))


def test_scores_are_consistent_with_fines(rebuilt, expected):
    store, _ = rebuilt
    scores_df = store.read("score").select("person_id", "score")
    assert_rows_equal(scores_df, expected(scores_sql.DRIVER_SCORES))


@pytest.mark.parametrize("output", [*rebuild.REPORTS, rebuild.PLATE_ANSWERS_TABLE])
def test_published_outputs_match_reference(rebuilt, expected, output):
    store, summary = rebuilt
    expected_rows = expected(getattr(reports_sql, output.upper()))
    assert_rows_equal(store.read(output), expected_rows)
    assert summary[output] == len(expected_rows)
    assert "password" not in store.read(output).columns


def test_snapshot_matches_reference(rebuilt, expected):
    store, summary = rebuilt
    expected_rows = expected(storage_sql.CREATE_SNAPSHOT)
    assert_rows_equal(store.read("unrecovered_snapshot"), expected_rows)
    assert summary["snapshot_create"] == len(expected_rows)


def test_jobs_on_rebuilt_store_count_automatic_bans_once(spark, rebuilt, expected):
    store, _ = rebuilt
    manual_bans = expected("FROM ban WHERE reason <> 'príliš vysoké skóre vodiča'")
    working_copy = open_working_copy(DataFolder(spark, store.root), None, "ban")
    assert_rows_equal(working_copy.read("ban"), store.read("ban"))
    assert_rows_equal(read_table(spark, working_copy.root, "ban"), manual_bans)
    assert_rows_equal(
        reports.banned_owners(spark, store.root), store.read("banned_owners")
    )


def test_interrupted_rebuild_restarts_when_input_changes(spark, store, tmp_path):
    def crash(*args):
        raise SimulatedCrash

    store.commit({name: Replace(spark.range(1)) for name in rebuild.PUBLISHED_TABLES})
    data_dir = write_tables(tmp_path / "data", person=[person(1)])
    with pytest.raises(SimulatedCrash):
        rebuild.run_pending_stages(
            store, DataFolder(spark, data_dir), [rebuild.LOAD_STAGES[0], [crash]]
        )

    write_tables(tmp_path / "data", person=[person(2), person(3), person(4)])
    assert ("person", 3, 0, 0, 0, 3) in rows_of(
        rebuild.load_registry(spark, data_dir, store.root)
    )
    assert not any(
        name in Store(spark, store.root) for name in rebuild.PUBLISHED_TABLES
    )


def test_rebuild_does_not_overwrite_input(spark, empty_dir):
    with pytest.raises(ValueError, match="must write elsewhere"):
        rebuild.load_registry(spark, empty_dir, f"{empty_dir}/")


def test_reload_is_idempotent_and_row_counts_reconcile(
    spark, awkward_dir, rebuilt, expected
):
    def count_rows(query):
        return expected(f"SELECT count(*) FROM ({query})")[0][0]

    first_store, _ = rebuilt
    load_counts = rows_of(rebuild.load_registry(spark, awkward_dir, first_store.root))
    feed_sql = {
        table.name: f"SELECT DISTINCT seq FROM {table.name}_feed" for table in TABLES
    } | {
        "fine": "FROM applied WHERE kind IS DISTINCT FROM 'ban'",
        "ban": "FROM applied WHERE kind = 'ban'",
    }
    automatic_ban_count = count_rows(
        "FROM ban WHERE reason = 'príliš vysoké skóre vodiča'"
    )

    assert len(load_counts) == len(TABLES)
    for table, stored, accepted, rejected, automatic, final in load_counts:
        assert stored + accepted + automatic == final == count_rows(f"FROM {table}")
        assert accepted + rejected == count_rows(feed_sql[table])
        assert automatic == (automatic_ban_count if table == "ban" else 0)
        assert_rows_equal(
            Store(spark, first_store.root).read(table), first_store.read(table)
        )
