"""End-to-end tests that build a small registry from scratch and check hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.functions import monotonically_increasing_id

from roadledger import cli
from roadledger.plans.audits import integrity_audit
from roadledger.plans.maintenance import migrate_registry
from roadledger.plans.rebuild import rebuild_and_publish
from roadledger.plans.scores import running_score
from roadledger.registry.loaders import admit_thefts
from roadledger.registry.summaries import SNAPSHOT_TABLE, take_snapshot
from roadledger.schema import FEEDS, RELATIONS, TABLES
from roadledger.sources.delimited import write_delimited
from roadledger.sources.store import Store
from roadledger.sources.tables import read_table
from tests.compare import assert_rows_equal
from tests.datasets import to_feed_rows, frame, write_tables

# The example's 26 inserts, in arrival order and matching each feed's schema. All personal data
# (names, birth numbers, emails and passwords) is synthetic.
INSERTS = {
    "person_feed": """
        9510101572 | Igor | Horný | 1995-10-10 | Purkyňova 93 | igor@azet.sk | 123456
            | B1 | DEFAULT | | | | občan;
        8503243325 | Alfons | Dolný | 1985-03-24 | Purkyňova 93 | alfons@azet.sk | 123456
            | A1,B1,B2 | DEFAULT | 0000000000 | poručík | dopravné oddelenie | policajt;
        0107177562 | Martin | Lavý | 2001-07-17 | Purkyňova 93 | martin@azet.sk | 123456
            | A1,B1,B2 | DEFAULT | 0000000001 | kapitán | dialničná polícia | policajt;
        0002092658 | Adam | Pravý | 2000-02-09 | Purkyňova 93 | adam@azet.cz | 123456
            | A1,B1,B2 | DEFAULT | 0000000002 | poručík | oddelenie odcudzenia majetka | policajt;
        9904171158 | Alexandra Saša | Stredná | 1999-04-17 | Purkyňova 93 | alexandra.sasa@azet.sk
            | 123456 | | DEFAULT | 0000000003 | poručík | dopravné oddelenie | policajt;
        9510101555 | Michal | Predný | 1995-10-10 | Purkyňova 93 | misko@azet.sk | 123456
            | B1 | DEFAULT | | | | občan""",
    "vehicle_feed": """
        3TMCZ5AN5GM015742 | 9904171158 | Škoda Fábia | hatchback | biela | 2003 | vhodný | euro2;
        7SKCZ5AN5GM864566 | 9904171158 | Škoda Felicia | supersport | červena | 1995 | vhodný
            | euro1;
        1TTCZ5FG5GM869876 | 0002092658 | Tatra 813 | nákladné | hnedá | 1985 | vhodný | euro0;
        9ARCZ5TR5FT985871 | 0107177562 | Alfa Romeo 166 | sedan | modrá metalíza | 2003 | nevhodný
            | euro4;
        9KGSW5TR5KG867461 | 9510101555 | Koenigsegg Agera RS | supersport | biela | 2014 | vhodný
            | euro6""",
    "registration_feed": """
        3TMCZ5AN5GM015742 | 9904171158 | 9904171158 | 2011-06-11 | ABC896HF;
        7SKCZ5AN5GM864566 | 9904171158 | 9904171158 | 2016-09-12 | ABC216HA;
        1TTCZ5FG5GM869876 | 9904171158 | 0002092658 | 2015-04-25 | TAT813RA;
        9ARCZ5TR5FT985871 | 9904171158 | 0107177562 | 2021-03-18 | SHB924AZ;
        9KGSW5TR5KG867461 | 9904171158 | 0002092658 | 2018-10-10 | ASD666FD;
        9KGSW5TR5KG867461 | 9904171158 | 0107177562 | 2020-09-17 | ASD876FD""",
    "theft_feed": """
        9KGSW5TR5KG867461 | 9904171158 | 2019-10-10 | Purkyňova 93 | 1000000 | nájdené;
        9KGSW5TR5KG867461 | 0107177562 | 2021-04-01 | pred policajnou stanicou | 900000 | nenájdené;
        9ARCZ5TR5FT985871 | 9904171158 | 2021-02-11 | pri internáte v Brne | 10 | nenájdené;
        1TTCZ5FG5GM869876 | 0002092658 | 2017-07-04 | vojenská základňa | 25000 | nenájdené""",
    "penalty_feed": """
        fine | 9510101555 | 9904171158 | nabural | 10 | 9999 | 2020-01-22 | za policajnou stanicou;
        fine | 9510101555 | 9904171158 | nabural | 10 | 9999 | 2020-01-22
            | pred policajnou stanicou;
        fine | 0107177562 | 9904171158 | prekročenie rýchlosti | 10 | 9999 | 2000-07-08
            | za policajnou stanicou;
        ban | 9510101555 | 9904171158 | nabúral vela krat | | 9999 | 2020-02-23 | ;
        ban | 0107177562 | 9904171158 | vysoká rýchlosť | | 9999 | 2000-07-10 | """,
}

# An additional theft, reported after the snapshot was taken.
LATER_THEFT = """
    7SKCZ5AN5GM864566 | 0002092658 | 2022-04-28 | základná škola v piešťanoch | 200 | nenájdené"""

EXPECTED_OUTPUTS = {
    "registrations_after_year": [
        ("Škoda Fábia", "3TMCZ5AN5GM015742", 2003, date(2011, 6, 11), "ABC896HF"),
        ("Alfa Romeo 166", "9ARCZ5TR5FT985871", 2003, date(2021, 3, 18), "SHB924AZ"),
        (
            "Koenigsegg Agera RS",
            "9KGSW5TR5KG867461",
            2014,
            date(2018, 10, 10),
            "ASD666FD",
        ),
        (
            "Koenigsegg Agera RS",
            "9KGSW5TR5KG867461",
            2014,
            date(2020, 9, 17),
            "ASD876FD",
        ),
    ],
    "unrecovered_thefts": [
        (2, "Koenigsegg Agera RS", "pred policajnou stanicou", date(2021, 4, 1)),
        (3, "Alfa Romeo 166", "pri internáte v Brne", date(2021, 2, 11)),
        (4, "Tatra 813", "vojenská základňa", date(2017, 7, 4)),
    ],
    "banned_owners": [
        ("9510101555", "Michal", "Predný", 9999),
        ("0107177562", "Martin", "Lavý", 9999),
    ],
    "vehicles_per_owner": [
        ("9904171158", "Alexandra Saša", "Stredná", 2),
        ("0002092658", "Adam", "Pravý", 1),
        ("0107177562", "Martin", "Lavý", 1),
        ("9510101555", "Michal", "Predný", 1),
    ],
    "officer_theft_stats": [
        ("9904171158", "Alexandra Saša", "Stredná", 2, 500_005.0),
        ("0107177562", "Martin", "Lavý", 1, 900_000.0),
        ("0002092658", "Adam", "Pravý", 1, 25_000.0),
    ],
    "never_fined": [
        ("9510101572", "Igor", "Horný"),
        ("8503243325", "Alfons", "Dolný"),
        ("0002092658", "Adam", "Pravý"),
        ("9904171158", "Alexandra Saša", "Stredná"),
    ],
    "department_vehicle_owners": [("9904171158", "Alexandra Saša", "Stredná")],
    "recovered_percentage": [(4, 1, 25.0, "25% ukradnutých vozidiel bolo nájdených.")],
    "find_vehicle_by_plate": [
        (1, "TAT813RA", "found", 1985, "Tatra 813", "1985 Tatra 813"),
        (
            2,
            "BMW46M3E",
            "not_found",
            None,
            None,
            "Vozidlo s špz BMW46M3E neexistuje v databázi.",
        ),
    ],
    "ban": [
        (
            1,
            "9510101555",
            "9904171158",
            "príliš vysoké skóre vodiča",
            9999,
            date(2020, 1, 22),
        ),
        (2, "9510101555", "9904171158", "nabúral vela krat", 9999, date(2020, 2, 23)),
        (3, "0107177562", "9904171158", "vysoká rýchlosť", 9999, date(2000, 7, 10)),
    ],
    "ban_cause": [(1, 2)],
}


def parse_feed(feed_name, text, first_seq=1):
    rows = (map(str.strip, row.split("|")) for row in text.split(";"))
    records = [
        dict(zip(RELATIONS[feed_name].columns, row, strict=True)) for row in rows
    ]
    return to_feed_rows(records, first_seq)


@pytest.fixture(scope="module")
def registry(spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("example"),
        plate_request=[(1, None, None, "TAT813RA"), (2, None, None, "BMW46M3E")],
        **{name: parse_feed(name, text) for name, text in INSERTS.items()},
    )
    output_dir = str(tmp_path_factory.mktemp("registry"))
    rebuild_and_publish(spark, data_dir, output_dir)
    return Store(spark, output_dir)


def test_cli_looks_up_single_plate(spark, registry, monkeypatch, capsys):
    monkeypatch.setattr(cli, "get_session", lambda job: spark)
    cli.main(["run", "plate_inquiry", registry.root, "plates=TAT813RA"])
    assert "1985 Tatra 813" in capsys.readouterr().out


def test_migrating_exported_rows_reproduces_registry(spark, registry, store, tmp_path):
    for table in TABLES:
        table_df = read_table(spark, registry.root, table.name).orderBy(table.key)
        write_delimited(
            table_df.withColumn("seq", monotonically_increasing_id()),
            f"{tmp_path}/{table.name}",
        )
    outcomes_df = migrate_registry(spark, store.root, str(tmp_path))
    assert_rows_equal(outcomes_df.groupBy("outcome").count(), [("accepted", 26)])
    for table in TABLES:
        assert_rows_equal(
            Store(spark, store.root).read(table.name), registry.read(table.name)
        )


def test_all_rows_are_accepted(registry):
    assert sum(registry.read(f"{feed.name}_receipt").count() for feed in FEEDS) == 26
    assert all(registry.read(f"{feed.name}_quarantine").isEmpty() for feed in FEEDS)


def test_loaded_tables_have_no_integrity_violations(spark, registry):
    assert integrity_audit(spark, registry.root).where("violations > 0").isEmpty()


@pytest.mark.parametrize("table", EXPECTED_OUTPUTS)
def test_output_table_matches_expected_rows(registry, table):
    assert_rows_equal(registry.read(table), EXPECTED_OUTPUTS[table])


def test_computes_total_and_running_scores(spark, registry):
    scores_df = registry.read("score").select("person_id", "score")
    assert scores_df.where("score = 0").count() == 4
    assert_rows_equal(
        scores_df.where("score <> 0"), [("9510101555", 20), ("0107177562", 10)]
    )
    assert_rows_equal(
        running_score(spark, registry.root),
        [(1, "9510101555", 10), (2, "9510101555", 20), (3, "0107177562", 10)],
    )


def test_snapshot_is_unchanged_until_refreshed(spark, registry):
    new_theft_df = frame(
        spark, parse_feed("theft_feed", LATER_THEFT, first_seq=5), "theft_feed"
    )
    registry.commit(admit_thefts(registry, new_theft_df))
    assert_rows_equal(
        registry.read(SNAPSHOT_TABLE).select("theft_id"), [(2,), (3,), (4,)]
    )
    registry.commit(take_snapshot(registry.read("theft")))
    assert_rows_equal(
        registry.read(SNAPSHOT_TABLE).select("theft_id"), [(2,), (3,), (4,), (5,)]
    )
