"""Check that each job with reference SQL returns the same columns, types and rows as that SQL."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from roadledger.cli import discover_jobs
from roadledger.operators.skew import SLICE_ROWS_SETTING
from tests.compare import assert_matches_sql


def _get_reference_sql(job) -> str | None:
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if _get_reference_sql(job)
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def comparisons(spark, request) -> dict[str, Future]:
    """Run all comparisons on one dataset. Each is small, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)

    def compare(job) -> None:
        assert_matches_sql(job(spark, data_dir), data_dir, _get_reference_sql(job))

    if request.param == "awkward_dir":
        spark.conf.set(SLICE_ROWS_SETTING, "8")
    with ThreadPoolExecutor(6) as pool:
        futures = {
            name: pool.submit(compare, job) for name, job in JOBS_WITH_SQL.items()
        }
    spark.conf.unset(SLICE_ROWS_SETTING)
    return futures


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()


def test_only_jobs_with_dedicated_tests_lack_reference_sql():
    assert set(discover_jobs()) - set(JOBS_WITH_SQL) == {
        "load_registry",
        "rebuild_and_publish",
        "create_tables",
        "append_files",
        "import_files",
        "migrate_registry",
        "officer_thefts",
        "release_quarantine",
        "screen_feeds",
        "integrity_audit",
        "fine_audit_sample",
        "fuzzy_person_linkage",
        "approx_drivers_per_officer",
        "approx_fined_drivers_rollup",
        "approx_damage_quantiles",
        "approx_frequent_plates",
        "predict_theft_recovery",
        "predict_theft_damage",
        "predict_reoffence",
        "forecast_daily_fines",
        "driver_segments",
    }
