"""Tests for person record linkage. All personal data is synthetic."""

import random
from datetime import date, timedelta
from itertools import combinations

import pytest

from roadledger.plans.identities import fuzzy_person_linkage, merge_duplicate_people
from roadledger.plans.scores import automatic_bans, driver_scores
from roadledger.registry.linkage import MATCH_FIELDS, build_linkage_keys
from roadledger.schema import TABLES
from roadledger.sources.store import Store
from roadledger.sources.tables import read_table
from tests.compare import assert_rows_equal, group_by_label, rows_of, fetch_sql_rows
from tests.datasets import to_feed_rows, person, person_id, write_tables


def someone(number, last_name, **overrides):
    """Build a person record that by default shares only its first name with other records."""
    defaults = {
        "last_name": last_name,
        "birth_date": date(1970, 1, 1) + timedelta(days=number),
    }
    return person(number, **defaults | overrides)


def stored_record_id(number):
    return f"person:{person_id(number)}"


@pytest.fixture(scope="module")
def linked(spark, tmp_path_factory):
    base_person = someone(1, "Šťastná")
    people = [
        base_person,
        someone(2, "STASNTA ", birth_date=base_person["birth_date"]),
        someone(
            3,
            "Vydatá",
            birth_date=base_person["birth_date"],
            email=base_person["email"].upper(),
        ),
        someone(4, "Šťastná"),
        someone(
            5,
            "Suseda",
            address=base_person["address"],
            birth_date=base_person["birth_date"],
        ),
        someone(6, "Kováč"),
        *(someone(20 + n, "Častý", email="nema@posta.example") for n in range(6)),
    ]
    incoming = [
        someone(7, "Vydattá", address="skusobna 3"),
        someone(8, "Kovač", person_id="800101/0006", birth_date="unknown", email=None),
        {"first_name": ""},
        {"first_name": ""},
    ]
    tmp_dir = tmp_path_factory.mktemp("identities")
    data_dir = write_tables(
        tmp_dir, person=people, person_feed=to_feed_rows(incoming) * 2
    )
    return fuzzy_person_linkage(spark, data_dir)


def test_links_typos_but_not_namesakes_neighbours_or_placeholders(linked):
    assert group_by_label(linked.select("record_id", "entity_id")) == {
        frozenset(
            [
                stored_record_id(1),
                stored_record_id(2),
                stored_record_id(3),
                "person_feed:1",
            ]
        ),
        frozenset([stored_record_id(6), "person_feed:2"]),
    }


def test_records_are_compared_with_stored_canonical_record(linked):
    pair = linked.where(linked.entity_id == stored_record_id(6))
    assert_rows_equal(
        pair.select("record_id", "records", "agrees_on", "similarity"),
        [
            (stored_record_id(6), 2, "birth_number,birth_date,email,address", 1.0),
            ("person_feed:2", 2, "birth_number", 0.625),
        ],
    )


def test_finds_known_duplicates_without_email(spark, medium_dir, tmp_path):
    sql = """
        SELECT 'person:' || a.person_id, 'person:' || b.person_id
        FROM person a JOIN person b USING (birth_date)
        WHERE lower(a.email) = lower(b.email) AND a.person_id < b.person_id"""
    duplicate_pairs = fetch_sql_rows(medium_dir, sql)
    for table in ("person", "person_feed"):
        df = spark.read.parquet(f"{medium_dir}/{table}.parquet")
        df.drop("email").write.parquet(f"{tmp_path}/{table}.parquet")

    clusters = group_by_label(
        fuzzy_person_linkage(spark, str(tmp_path)).select("record_id", "entity_id")
    )
    matched_count = sum(
        any(cluster.issuperset(pair) for cluster in clusters)
        for pair in duplicate_pairs
    )
    assert matched_count >= 0.9 * len(duplicate_pairs) > 0


def test_precision_and_recall_with_shared_addresses_and_names(spark, tmp_path):
    rng = random.Random(0)
    first_names, last_names = (
        ["".join(rng.choices("aeiouklmnprstv", k=7)) for _ in range(n)]
        for n in (200, 800)
    )

    def make_person(number, **overrides):
        birth_date = date(
            rng.randrange(1940, 2000), rng.randint(1, 12), rng.randint(1, 12)
        )
        defaults = {
            "first_name": rng.choice(first_names),
            "last_name": rng.choice(last_names),
            "birth_date": birth_date,
        }
        return person(number, **defaults | overrides)

    def make_duplicate(number, original):
        """Add a last name typo and swap the birth day and month. Odd numbers get a new address."""
        birth_date = original["birth_date"]
        shared_fields = {
            name: original[name] for name in ("first_name", "address")[: 2 - number % 2]
        }
        swapped_date = birth_date.replace(month=birth_date.day, day=birth_date.month)
        return person(
            number,
            **shared_fields,
            last_name=original["last_name"][:-1] + "x",
            birth_date=swapped_date,
        )

    neighbours = [make_person(number, address="Vežová 1") for number in range(50)]
    other_people = [make_person(number) for number in range(50, 4000)]
    placeholder = {
        "first_name": "Jan",
        "last_name": "Novak",
        "birth_date": date(1900, 1, 1),
    }
    namesakes = [make_person(number, **placeholder) for number in range(4000, 4040)]
    duplicates = [
        make_duplicate(5000 + number, (neighbours + other_people)[number])
        for number in range(40, 140)
    ]
    data_dir = write_tables(
        tmp_path, person=neighbours + other_people + namesakes + duplicates
    )

    clusters = group_by_label(
        fuzzy_person_linkage(spark, data_dir).select("record_id", "entity_id")
    )
    predicted_pairs = {
        pair for cluster in clusters for pair in combinations(sorted(cluster), 2)
    }
    true_pairs = {
        (stored_record_id(number), stored_record_id(5000 + number))
        for number in range(40, 140)
    }
    assert all(
        (stored_record_id(number), stored_record_id(5000 + number)) in predicted_pairs
        for number in range(40, 50, 2)
    )
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(true_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.98 * len(predicted_pairs)


def make_records_with_last_names(spark, last_names):
    """Build one record per last name, with identical values in all other match fields."""
    match_values = ("8001010001", "1980-01-01", "eva@posta.example", "skusobna1")
    rows = [
        (str(number), "eva", last_name, *match_values)
        for number, last_name in enumerate(last_names)
    ]
    return spark.createDataFrame(rows, ["record_id", "given", "family", *MATCH_FIELDS])


def test_key_count_for_identical_names_is_independent_of_length(spark):
    short_name_key_count, long_name_key_count = (
        build_linkage_keys(
            make_records_with_last_names(spark, [last_name] * 2), 7.0
        ).count()
        for last_name in ("ab", "abcdefghijklmnop")
    )
    assert short_name_key_count == long_name_key_count > 0


def test_typo_variants_share_a_key_when_block_is_split_across_tasks(spark, tiny_slices):
    paired_names = [
        letter * 4 + suffix for letter in "abcdefghijklmnopqrst" for suffix in "xy"
    ]
    keys = build_linkage_keys(
        make_records_with_last_names(spark, [*paired_names, "zzzzz"]), -4.0
    )
    ids_by_key = keys.groupBy("key").agg({"record_id": "collect_set"}).collect()
    candidate_pairs = {frozenset(ids) for _, ids in ids_by_key if len(ids) == 2}
    assert candidate_pairs == {
        frozenset([str(n), str(n + 1)]) for n in range(0, len(paired_names), 2)
    }


def test_merged_registry_is_complete_and_references_no_removed_ids(
    spark, awkward_dir, store
):
    merge_duplicate_people(spark, awkward_dir, store.root)
    merged_store = Store(spark, store.root)
    removed_ids = {
        row.person_id for row in merged_store.read("merged_person").collect()
    }
    assert removed_ids
    for table in TABLES:
        rows = rows_of(read_table(spark, store.root, table.name))
        assert not removed_ids & {value for row in rows for value in row}
        dropped_count = len(fetch_sql_rows(awkward_dir, f"FROM {table.name}")) - len(
            rows
        )
        assert dropped_count == (len(removed_ids) if table.name == "person" else 0)
    assert_rows_equal(
        merged_store.read("score").select("person_id", "score"),
        driver_scores(spark, store.root),
    )
    ban_causes = merged_store.read("ban_cause").select("fine_id")
    assert_rows_equal(ban_causes, automatic_bans(spark, store.root).select("fine_id"))
