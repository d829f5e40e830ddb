"""Test the physical plan properties that determine how jobs scale on a large cluster."""

import re

import pytest

from roadledger.operators.ordered import OrderedGroups, row_number
from roadledger.plans import bans, plates, quality, reports, scores, thefts, vehicles
from roadledger.registry.validation import screen
from roadledger.runtime.session import temporary_settings
from roadledger.schema import PENALTY_FEED
from roadledger.sources.tables import DataFolder
from tests.compare import assert_rows_equal, get_query_plan


@pytest.fixture
def plan(spark, awkward_dir, tiny_slices):
    """Yield a function that returns a job's plan with hot keys and auto-broadcast disabled."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 999,
    }
    with temporary_settings(spark, settings):
        yield lambda job: re.sub(r"#\d+L?", "", get_query_plan(job(spark, awkward_dir)))


@pytest.mark.parametrize(
    "job",
    [
        bans.fines_during_ban,
        bans.banned_drivers_daily,
        plates.plate_near_matches,
        plates.plate_lookup_as_of,
        scores.ban_threshold_sweep,
        thefts.owner_at_theft,
        thefts.theft_rate_by_model,
    ],
)
def test_range_and_ranking_jobs_avoid_nested_loop_joins_and_python_udfs(plan, job):
    assert not re.search("CartesianProduct|NestedLoop|Python|Pandas|InArrow", plan(job))


def test_officer_report_prunes_columns_and_aggregates_before_shuffle(plan):
    plan_text = plan(reports.officer_theft_stats)
    assert "ReadSchema: struct<officer_id:string,damage:bigint>" in plan_text
    assert (
        "ReadSchema: struct<person_id:string,first_name:string,last_name:string>"
        in plan_text
    )
    assert re.search(
        r"Exchange hashpartitioning\(officer_id.*\n.*partial_sum", plan_text
    )
    assert plan_text.count("Exchange") == 2


def test_filters_are_pushed_down_to_file_scans(plan):
    assert "EqualTo(status,nenájdené)" in plan(reports.unrecovered_thefts)
    assert "GreaterThan(production_year,2000)" in plan(reports.registrations_after_year)


def test_row_level_check_shuffles_only_violations(plan):
    plan_text = plan(quality.malformed_emails)
    assert "ReadSchema: struct<seq:bigint,email:string>" in plan_text
    assert plan_text.count("Exchange") == 1


@pytest.mark.parametrize("job", [scores.running_score, vehicles.ownership_periods])
def test_windows_over_hot_keys_are_partitioned_by_slice(plan, job):
    plan_text = plan(job)
    windows = [line for line in plan_text.splitlines() if " Window " in line]
    assert windows
    assert all("_slice" in line for line in windows)
    assert "SortMergeJoin" not in plan_text


def test_hot_plate_lookup_uses_salted_join(plan):
    assert "SortMergeJoin [plate, _salt]" in plan(reports.find_vehicle_by_plate)


def test_slice_assignment_avoids_structs_and_overflow_checked_addition(spark):
    values = [None, *range(-100, 100)]
    df = spark.createDataFrame([(value,) for value in reversed(values)], "value long")
    groups = OrderedGroups.of(df, [], ["value"])
    assert "_slice" in groups.frame.columns
    assert not re.search(r"struct\(| \+ ", get_query_plan(groups.frame))
    expected = [(value, position) for position, value in enumerate(values, start=1)]
    assert_rows_equal(groups.annotate(place=row_number()).rows, expected)


def test_foreign_key_validation_uses_single_shuffle(plan):
    def validate_penalty_feed(spark, data_dir):
        source = DataFolder(spark, data_dir)
        return screen(source.read(PENALTY_FEED.name), PENALTY_FEED, source)

    plan_text = plan(validate_penalty_feed)
    assert (
        "hashpartitioning(value" in plan_text
        and "hashpartitioning(seq, driver_id" not in plan_text
    )
