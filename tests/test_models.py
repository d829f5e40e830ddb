"""Evaluate the models on held-out data."""

import math
from datetime import date
from functools import partial
from statistics import fmean, median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when, year

from roadledger.plans import models
from roadledger.runtime.concurrency import run_concurrently
from roadledger.sources.tables import read_table
from tests.compare import group_by_label, rows_of, fetch_sql_rows
from tests.datasets import fine, person_id, theft, vehicle, write_tables

MODELS = [
    models.predict_theft_recovery,
    models.predict_theft_damage,
    models.predict_reoffence,
    models.forecast_daily_fines,
    models.driver_segments,
]

NEW_YEAR = date(2024, 1, 1)
KNOWN_THEFTS = "FROM theft JOIN vehicle USING (vin)"


def area_under_curve(predictions, labels):
    ranks = pd.Series(predictions).rank()
    labels = np.array(labels)
    num_positive = labels.sum()
    return (ranks[labels].sum() - num_positive * (num_positive + 1) / 2) / (
        num_positive * (~labels).sum()
    )


def test_theft_recovery_outperforms_base_rate(spark, large_dir):
    ids, predictions, labels = zip(
        *rows_of(models.predict_theft_recovery(spark, large_dir))
    )
    labels_sql = (
        f"SELECT theft_id, status = 'nájdené' {KNOWN_THEFTS} WHERE year(theft_date)"
    )
    base_rate = fmean(
        recovered for _, recovered in fetch_sql_rows(large_dir, f"{labels_sql} < 2023")
    )

    assert sorted(zip(ids, labels)) == sorted(
        fetch_sql_rows(large_dir, f"{labels_sql} >= 2023")
    )
    assert area_under_curve(predictions, labels) >= 0.70
    assert math.dist(predictions, labels) < math.dist([base_rate] * len(labels), labels)


def test_theft_damage_halves_median_baseline_error(spark, large_dir):
    rows = rows_of(models.predict_theft_damage(spark, large_dir))
    sql = f"SELECT median(damage) {KNOWN_THEFTS} WHERE year(theft_date) < 2023"
    [(median_damage,)] = fetch_sql_rows(large_dir, sql)
    error = median(
        abs(math.log1p(prediction) - math.log1p(damage))
        for _, damage, prediction in rows
    )
    baseline_error = median(
        abs(math.log1p(median_damage) - math.log1p(damage)) for _, damage, _ in rows
    )
    assert error <= baseline_error / 2


def test_reoffence_meets_auc_and_calibration_thresholds(spark, large_dir):
    drivers, past_fines, predictions, labels = zip(
        *rows_of(models.predict_reoffence(spark, large_dir))
    )
    sql = """
        SELECT driver_id, count(*) FILTER (year(fine_date) < 2024) AS past,
            bool_or(year(fine_date) = 2024)
        FROM fine GROUP BY 1 HAVING past > 0"""
    assert sorted(zip(drivers, past_fines, labels)) == sorted(
        fetch_sql_rows(large_dir, sql)
    )
    assert area_under_curve(predictions, labels) >= 0.68
    assert fmean(predictions) == pytest.approx(fmean(labels), abs=0.10)


def test_forecast_outperforms_previous_year_mean(spark, large_dir):
    rows = rows_of(models.forecast_daily_fines(spark, large_dir))
    daily_counts = dict(
        fetch_sql_rows(large_dir, "SELECT fine_date, count(*) FROM fine GROUP BY 1")
    )
    previous_year_mean = (
        sum(count for day, count in daily_counts.items() if day.year == 2023) / 365
    )

    assert len({day for day, _, _ in rows if day.year == 2024}) == len(rows) == 366
    assert all(actual == daily_counts.get(day, 0) for day, _, actual in rows)
    error = fmean(abs(forecast - actual) for _, forecast, actual in rows)
    assert error <= 0.6 * fmean(
        abs(previous_year_mean - actual) for _, _, actual in rows
    )


def test_segments_explain_profile_variance(spark, large_dir):
    rows = rows_of(models.driver_segments(spark, large_dir))
    fines = pd.DataFrame(
        fetch_sql_rows(large_dir, "SELECT driver_id, reason FROM fine")
    )
    counts = pd.crosstab(fines[0], fines[1]).loc[lambda table: table.sum(axis=1) >= 5]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    segments = {driver: segment for driver, _, segment in rows}

    assert {driver: total for driver, total, _ in rows} == counts.sum(axis=1).to_dict()
    assert set(segments.values()) == {0, 1, 2, 3}
    within_cluster_sse = (
        ((profiles - profiles.groupby(segments).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        within_cluster_sse
        <= 0.65 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    )


def test_segments_separate_groups_that_differ_only_in_rare_reasons(spark, tmp_path):
    driver_reasons = [(99, f"common {i}") for i in range(400)] * 60
    driver_reasons += [(driver, f"rare {driver % 4}") for driver in range(40)] * 5
    fines = [
        fine(fine_id, driver, 1, reason=reason)
        for fine_id, (driver, reason) in enumerate(driver_reasons)
    ]
    segments_df = models.driver_segments(
        spark, write_tables(tmp_path, fine=fines)
    ).where("fines = 5")
    expected = {frozenset(map(person_id, range(group, 40, 4))) for group in range(4)}
    assert group_by_label(segments_df.drop("fines")) == expected


@pytest.mark.parametrize(
    ("model", "estimate", "table", "since", "column", "value"),
    [
        (
            models.predict_theft_recovery,
            "recovery_probability",
            "theft",
            2023,
            "status",
            "nájdené",
        ),
        (models.predict_theft_damage, "predicted_damage", "theft", 2023, "damage", 1),
        (models.predict_reoffence, "probability", "fine", 2024, "driver_id", "nobody"),
        (
            models.forecast_daily_fines,
            "forecast_fines",
            "fine",
            2024,
            "fine_date",
            NEW_YEAR,
        ),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, small_dir, tmp_path, model, estimate, table, since, column, value
):
    modified_col = when(year(f"{table}_date") >= since, lit(value)).otherwise(
        col(column)
    )
    modified_df = read_table(spark, small_dir, table).withColumn(column, modified_col)
    modified_df.write.parquet(f"{tmp_path}/{table}.parquet")
    read_table(spark, small_dir, "vehicle").write.parquet(f"{tmp_path}/vehicle.parquet")

    def collect_predictions(data_dir):
        df = model(spark, data_dir)
        return dict(rows_of(df.select(df[0], estimate)))

    tasks = [
        partial(collect_predictions, data_dir)
        for data_dir in (small_dir, str(tmp_path))
    ]
    before, after = run_concurrently(spark, tasks)
    assert after == pytest.approx(before)


@pytest.fixture
def uniform_dir(tmp_path):
    """Write a dataset whose only training data is one theft and one driver's identical fines."""
    thefts = [theft(1, theft_date=date(2020, 1, 1)), theft(2, stolen=1, damage=0)]
    fines = [fine(fine_id, 1, 1, fine_date=date(2023, 12, 31)) for fine_id in range(6)]
    vehicles = [vehicle(0), vehicle(1, vehicle_type="nový", production_year=9999)]
    return write_tables(tmp_path, theft=thefts, fine=fines, vehicle=vehicles)


@pytest.mark.parametrize("folder", ["awkward_dir", "uniform_dir", "empty_dir"])
def test_predictions_are_finite_and_in_range_on_edge_case_data(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    for result_df in run_concurrently(
        spark, [partial(model, spark, data_dir) for model in MODELS]
    ):
        table = result_df.toArrow()
        assert not any(column.null_count for column in table.columns)
        for name in (name for name, dtype in result_df.dtypes if dtype == "double"):
            upper_bound = 1 if "probability" in name else 1e12
            assert all(
                0 <= value <= upper_bound for value in table[name].to_pylist()
            ), name
