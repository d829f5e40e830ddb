"""Test edge cases of insert validation. All values are synthetic; many are deliberately invalid."""

from collections import Counter

import pytest

from roadledger.plans.audits import integrity_audit
from roadledger.plans.quality import screen_feeds
from tests.compare import rows_of
from tests.datasets import (
    to_feed_rows,
    fine,
    penalty,
    person,
    person_id,
    theft,
    vehicle,
    vin,
    write_tables,
)


def registration(**changes):
    foreign_keys = {"vin": vin(0), "officer_id": person_id(0), "owner_id": person_id(0)}
    return (
        foreign_keys | {"registration_date": "2025-01-01", "plate": "BA123XY"} | changes
    )


def each(make_row, column, values, reasons):
    return [
        (make_row(**{column: value}), reasons.replace("_:", f"{column}:"))
        for value in values
    ]


def citizen(**changes):
    return person(1) | changes


def officer(**changes):
    return person(1, badge_number=7) | changes


def car(**changes):
    return vehicle(1, **changes)


def report(**changes):
    return theft(0, **changes)


CASES = {
    "person_feed": [
        *each(citizen, "person_id", ["900101/123", "9002311234"], ""),
        *each(
            citizen,
            "person_id",
            ["9013011234", "9051011234", "9001321234"],
            "_:malformed",
        ),
        *each(citizen, "person_id", ["90010112", "9001011234\n"], "_:malformed"),
        *each(citizen, "email", ["a.1@b.sk", "..@b.c"], ""),
        *each(
            citizen,
            "email",
            ["a_b@c.sk", "a@b1.sk", "a@b.co.uk", "a\\b@c.sk"],
            "_:malformed",
        ),
        *each(citizen, "first_name", ["", None], "_:missing"),
        *each(citizen, "first_name", [" ", "NULL", "ž" * 10], ""),
        *each(citizen, "birth_date", ["2023-02-29"], "_:not_a_date"),
        *each(citizen, "score", ["DEFAULT", "-5", "", None], ""),
        *each(citizen, "score", ["default"], "_:not_a_number"),
        *each(citizen, "person_type", ["Občan", "obc\u030can"], "_:not_allowed"),
        *each(citizen, "badge_number", ["7"], "person_type:wrong_subtype"),
        *each(officer, "badge_number", ["007", "-1"], ""),
        *each(officer, "badge_number", ["x", "DEFAULT"], "_:not_a_number"),
        *each(officer, "officer_rank", [None, ""], "person_type:wrong_subtype"),
        *each(officer, "officer_rank", ["ž" * 6], "_:too_long"),
    ],
    "vehicle_feed": [
        *each(car, "vin", ["1IOQAAAAAAA123456"], ""),
        *each(car, "vin", ["WAAAAAAAAAA123456", "1AAAAAAAAAA12345X"], "_:malformed"),
        *each(car, "production_year", ["0", "-9999", "9999.4"], ""),
        *each(
            car, "production_year", ["10000", "9999.5", "9" * 50], "_:too_many_digits"
        ),
        *each(car, "owner_id", [person_id(0) + " ", "800101/0000"], "_:unknown_parent"),
    ],
    "registration_feed": [
        *each(registration, "plate", ["1", "BA123XY"], ""),
        *each(
            registration,
            "plate",
            ["ABCDEF", "BG123XY", "ba123xy", "1\nG"],
            "_:malformed",
        ),
        (
            registration(vin="?", owner_id="?"),
            "owner_id:unknown_parent,vin:unknown_parent",
        ),
    ],
    "theft_feed": [
        *each(report, "damage", ["0", "-0.4"], ""),
        *each(report, "damage", ["-0.5"], "_:negative"),
        (report(place="", vin="?"), "place:missing,vin:unknown_parent"),
    ],
    "penalty_feed": [
        (penalty(0, None, place=None), "points:missing,place:missing"),
        (penalty(0, -1, "ban", place="x" * 99), ""),
        (penalty(0, None, "Fine"), "kind:not_allowed"),
    ],
}


@pytest.fixture(scope="module")
def verdicts(spark, tmp_path_factory):
    feeds = {
        name: to_feed_rows([row for row, _ in cases]) * 2
        for name, cases in CASES.items()
    }
    folder = tmp_path_factory.mktemp("rules")
    data_dir = write_tables(folder, person=[person(0)], vehicle=[vehicle(0)], **feeds)
    return rows_of(screen_feeds(spark, data_dir))


@pytest.mark.parametrize(
    ("feed", "seq", "reasons"),
    [
        (feed, seq, case[1])
        for feed, cases in CASES.items()
        for seq, case in enumerate(cases, 1)
    ],
)
def test_each_row_is_validated_once_with_all_failure_reasons(
    verdicts, feed, seq, reasons
):
    only_fk_violations = all(
        reason.endswith("unknown_parent") for reason in reasons.split(",")
    )
    outcome = "sound" if not reasons else "orphan" if only_fk_violations else "invalid"
    assert [row[2:] for row in verdicts if row[:2] == (feed, seq)] == [
        (outcome, reasons)
    ]


def test_stored_tables_are_audited_against_every_rule(spark, tmp_path):
    people = [
        person(0, badge_number=1),
        person(1, badge_number=1),
        person(1, email="nowhere"),
    ]
    data_dir = write_tables(
        tmp_path,
        person=[*people, person(1, score=-(10**10), department="hliadka")],
        vehicle=[vehicle(0, production_year=9999), vehicle(1, 7, colour="ž" * 11)],
        theft=[
            theft(1, damage=0),
            theft(1, damage=-1, status="?"),
            theft(None, theft_date=None),
        ],
        fine=[fine(1, 8, 9_999_999_999), fine(2, 8, 1, driver_id=None), fine(3, 8, 1)],
    )
    audit_rows = rows_of(integrity_audit(spark, data_dir))
    assert {":".join(row[:3]): row[3] for row in audit_rows if row[3]} == {
        "person:person_id:repeated": 2,
        "person:badge_number:repeated": 1,
        "person:email:malformed": 1,
        "person:score:too_many_digits": 1,
        "person:person_type:wrong_subtype": 1,
        "vehicle:owner_id:unknown_parent": 1,
        "vehicle:colour:too_long": 1,
        "theft:theft_id:repeated": 1,
        "theft:theft_id:missing": 1,
        "theft:theft_date:missing": 1,
        "theft:damage:negative": 1,
        "theft:status:not_allowed": 1,
        "fine:driver_id:missing": 1,
        "fine:driver_id:unknown_parent": 2,
    }
    checks_per_rule = Counter(rule for _, _, rule, _ in audit_rows)
    rules = (
        "missing",
        "repeated",
        "unknown_parent",
        "too_long",
        "too_many_digits",
        "negative",
    )
    assert [checks_per_rule[rule] for rule in rules] == [43, 7, 10, 22, 7, 4]
