"""Check sketch estimates and samples against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean

import pytest

from roadledger.plans import estimates
from roadledger.plans.fines import fine_audit_sample
from roadledger.sources.store import Store
from roadledger.sources.tables import read_table
from tests.compare import assert_rows_equal, rows_of, fetch_sql_rows
from tests.datasets import fine, write_tables


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def key_by_first_column(rows):
    return {row[0]: row[1:] for row in rows}


def test_drivers_per_officer(spark, data_dir):
    sql = "SELECT officer_id, count(*), count(DISTINCT driver_id) FROM fine GROUP BY 1"
    exact = key_by_first_column(fetch_sql_rows(data_dir, sql))
    estimated = key_by_first_column(
        rows_of(estimates.approx_drivers_per_officer(spark, data_dir))
    )
    assert estimated.keys() == exact.keys()
    outliers = 0
    for officer_id, (fine_count, driver_count) in exact.items():
        assert estimated[officer_id] == (
            fine_count,
            pytest.approx(driver_count, rel=0.25, abs=4),
        )
        outliers += estimated[officer_id][1] != pytest.approx(
            driver_count, rel=0.1, abs=2
        )
    assert outliers <= len(exact) / 100


def test_repeat_fines_do_not_change_distinct_driver_estimates(spark, tmp_path):
    original_fines = [fine(i, i, 1, officer_id=str(i % 20)) for i in range(4000)]
    repeat_fines = [row | {"fine_id": -1 - row["fine_id"]} for row in original_fines]
    before, after = (
        estimates.approx_drivers_per_officer(
            spark, write_tables(tmp_path / name, fine=fines)
        )
        for name, fines in (
            ("once", original_fines),
            ("twice", original_fines + repeat_fines),
        )
    )
    assert_rows_equal(after.drop("fines"), before.drop("fines"))


def test_fined_drivers_rollup(spark, data_dir, tmp_path):
    sql = """
        SELECT period, count(*), count(DISTINCT driver_id)
        FROM fine,
            unnest([strftime(fine_date, '%Y-%m'), strftime(fine_date, '%Y'), 'all']) t(period)
        GROUP BY 1"""
    exact = key_by_first_column(fetch_sql_rows(data_dir, sql))
    rollup = estimates.approx_fined_drivers_rollup(spark, data_dir, str(tmp_path))
    assert key_by_first_column(rows_of(rollup)) == {
        period: (fine_count, pytest.approx(driver_count, rel=0.05, abs=2))
        for period, (fine_count, driver_count) in exact.items()
    }
    sketches = rows_of(
        Store(spark, str(tmp_path)).read("monthly_fined_drivers").select("drivers")
    )
    assert len(sketches) == sum("-" in period for period in exact)
    assert all(len(sketch) < 17_000 for (sketch,) in sketches)


def test_damage_quantiles(spark, data_dir):
    sql = """
        SELECT vehicle_type, list(damage ORDER BY damage)
        FROM theft JOIN vehicle USING (vin) GROUP BY 1"""
    amounts = dict(fetch_sql_rows(data_dir, sql))
    quantiles = rows_of(estimates.approx_damage_quantiles(spark, data_dir))
    assert len(quantiles) == len(amounts) * len(estimates.PERCENTILES)
    for vehicle_type, percentile, theft_count, damage in quantiles:
        min_rank = bisect_left(amounts[vehicle_type], damage) + 1
        max_rank = bisect_right(amounts[vehicle_type], damage)
        tolerance = 0.002 * theft_count + 1
        assert theft_count == len(amounts[vehicle_type])
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= percentile * theft_count / 100
            <= max_rank + tolerance
        )


def test_frequent_plates(spark, data_dir):
    sql = "SELECT plate, count(*) FROM plate_request WHERE plate <> '' GROUP BY 1"
    exact = dict(fetch_sql_rows(data_dir, sql))
    total = sum(exact.values())
    estimated = dict(rows_of(estimates.approx_frequent_plates(spark, data_dir)))
    assert {
        plate for plate, count in exact.items() if count >= 0.003 * total
    } <= estimated.keys()
    for plate, estimate in estimated.items():
        assert exact[plate] >= 0.002 * total
        assert abs(estimate - exact[plate]) <= 0.0005 * total


@pytest.mark.usefixtures("tiny_slices")
def test_audit_sample_has_exact_size_and_is_unbiased(spark, data_dir):
    sql = """
        SELECT fine_id, officer_id, driver_id, count(*) OVER (PARTITION BY officer_id),
            row_number() OVER (PARTITION BY officer_id ORDER BY fine_id)
        FROM fine"""
    fines = key_by_first_column(fetch_sql_rows(data_dir, sql))
    sample = rows_of(fine_audit_sample(spark, data_dir))
    quotas = {
        officer_id: math.ceil(total / 50) for officer_id, _, total, _ in fines.values()
    }

    assert Counter(row[1] for row in sample) == quotas
    assert len(key_by_first_column(sample)) == len(sample)
    for fine_id, officer_id, driver_id, total, weight in sample:
        assert (officer_id, driver_id, total) == fines[fine_id][:3]
        assert weight == total / quotas[officer_id]
    if sample:
        mean_position = fmean((fines[row[0]][3] - 0.5) / row[3] for row in sample)
        assert abs(mean_position - 0.5) <= 1.5 / math.sqrt(len(sample))


def test_audit_sample_depends_on_seed_but_not_file_layout(spark, small_dir, tmp_path):
    read_table(spark, small_dir, "fine").repartition(7).write.parquet(
        f"{tmp_path}/fine.parquet"
    )
    sample = rows_of(fine_audit_sample(spark, small_dir))
    assert_rows_equal(fine_audit_sample(spark, str(tmp_path)), sample)
    assert set(rows_of(fine_audit_sample(spark, small_dir, seed=1))) != set(sample)
