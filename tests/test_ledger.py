"""Test the ledger against a reference that applies penalties sequentially."""

import random

import pytest

from roadledger.registry import ledger
from roadledger.registry.penalties import SCORE_TABLE, init_scores, update_scores
from roadledger.sources.store import Replace, Store
from tests.compare import assert_rows_equal
from tests.datasets import (
    to_feed_rows,
    generate_edge_case_tables,
    fine,
    frame,
    penalty,
    person,
    person_id,
)

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.mark.parametrize(("seed", "threshold", "partitions"), [(2, 10, 1), (3, 0, 9)])
def test_scores_and_bans_match_sequential_reference(spark, seed, threshold, partitions):
    tables = generate_edge_case_tables(seed)
    expected_scores = {row["person_id"]: row["score"] for row in tables["person"]}
    expected_bans = []
    for fine_row in sorted(tables["fine"], key=lambda row: row["fine_id"]):
        if expected_scores.get(fine_row["driver_id"]) is not None:
            expected_scores[fine_row["driver_id"]] += fine_row["points"]
            if expected_scores[fine_row["driver_id"]] > threshold:
                expected_bans.append(
                    (
                        fine_row["fine_id"],
                        fine_row["points_validity"],
                        fine_row["fine_date"],
                    )
                )

    people_df = frame(spark, tables["person"], "person")
    fines_df = frame(spark, tables["fine"], "fine").repartition(partitions)
    bans_df = ledger.automatic_bans(people_df, fines_df, threshold)
    assert_rows_equal(
        ledger.current_scores(people_df, fines_df), expected_scores.items()
    )
    assert_rows_equal(bans_df.select("fine_id", "duration", "ban_date"), expected_bans)
    result = ledger.compute_scores_and_bans(people_df, fines_df, threshold)
    assert_rows_equal(result.scores, expected_scores.items())
    assert_rows_equal(result.bans, bans_df)


def test_points_of_unknown_drivers_are_reported_as_unclaimed(spark):
    people = [person(0, score=8), person(1, score=11), person(2, score=None)]
    driver_points = [(0, 2), (7, 4), (0, 1), (2, 20), (8, 0), *[(7, 1)] * 60]
    fines = [
        fine(fine_id, driver, points)
        for fine_id, (driver, points) in enumerate(driver_points)
    ]
    result = ledger.compute_scores_and_bans(
        frame(spark, people, "person"), frame(spark, fines, "fine")
    )
    assert_rows_equal(
        result.scores, [(person_id(0), 11), (person_id(1), 11), (person_id(2), None)]
    )
    assert_rows_equal(result.bans.select("fine_id"), [(2,)])
    assert_rows_equal(result.unclaimed, [(person_id(7), 64), (person_id(8), 0)])


@pytest.mark.parametrize(
    "ends", [[200], [1, 120, 200]], ids=["one_batch", "three_batches"]
)
def test_score_table_is_independent_of_batch_boundaries(spark, store, ends):
    rng = random.Random(4)
    people = [
        person(0, score=-90),
        person(1),
        person(2, score=None),
        person(3, score=11),
    ]
    kinds = rng.choices(["fine", "ban"], [9, 1], k=200)
    feed_rows = to_feed_rows(
        [penalty(rng.choice([0, 0, 1, 2]), rng.randrange(4), kind) for kind in kinds]
    )

    expected = {row["person_id"]: (row["score"], 0, 0, None) for row in people}
    for row in feed_rows:
        score, fine_count, ban_count, _ = expected[row["driver_id"]]
        is_fine = row["kind"] == "fine"
        if is_fine and score is not None:
            score += int(row["points"])
        is_banned = not is_fine or (score is not None and score > 10)
        expected[row["driver_id"]] = (
            score,
            fine_count + is_fine,
            ban_count + is_banned,
            row["seq"],
        )

    people_df = frame(spark, people, "person")
    store.commit(
        {"person": Replace(people_df)}
        | init_scores(people_df, frame(spark, [], "fine"))
    )
    for end in ends:
        # Each batch replays all earlier rows and is applied through a freshly opened store.
        store = Store(spark, store.root)
        store.commit(
            update_scores(store, frame(spark, feed_rows[:end], "penalty_feed"))
        )
    assert_rows_equal(
        store.read(SCORE_TABLE),
        [(driver_id, *state) for driver_id, state in expected.items()],
    )
