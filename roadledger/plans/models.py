"""Predictive models trained on historical registry data.

Each model is trained on rows before a cutoff and scores the rows on or after it. The actual outcome
is returned with the prediction, so the model can be evaluated on held-out data.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    cos,
    count_if,
    datediff,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sin,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from roadledger.operators import learning
from roadledger.operators.frames import create_date_range
from roadledger.operators.identity import assign_ids
from roadledger.operators.learning import ESTIMATE
from roadledger.runtime.scratch import materialize, materialize_with_count
from roadledger.schema import FOUND
from roadledger.sources.tables import read_table, read_tables

# The data contains production years such as 0 and 9999. Impute a typical age for those vehicles.
_MAX_AGE = 100
_TYPICAL_AGE = 10


def predict_theft_recovery(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Predict the recovery probability of each vehicle stolen on or after `cutoff`."""
    train_df, test_df = _split_thefts_at_cutoff(spark, data_dir, cutoff)
    features = ["vehicle_type", "town", "age", "old_age", "value"]
    scored = learning.estimate_probability(train_df, test_df, features, "recovered")
    return scored.select(
        "theft_id", col(ESTIMATE).alias("recovery_probability"), "recovered"
    )


def predict_theft_damage(
    spark: SparkSession, data_dir: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Predict the damage for each theft on or after `cutoff`, to compare with the reported amount.

    The model is trained on the log of positive damage amounts. Outliers more than three
    interquartile ranges outside the quartiles are excluded as likely data entry errors.
    """
    train_df, test_df = _split_thefts_at_cutoff(spark, data_dir, cutoff)
    positive_df = train_df.where(col("damage") > 0)
    q1, q3 = positive_df.approxQuantile("log_damage", [0.25, 0.75], 0.001) or (0.0, 0.0)
    margin = 3 * (q3 - q1)
    inliers_df = positive_df.where(col("log_damage").between(q1 - margin, q3 + margin))
    features = ["vehicle_type", "model", "age", "old_age"]
    scored = learning.estimate_value(inliers_df, test_df, features, "log_damage")
    predicted = expm1(greatest(ESTIMATE, lit(0.0))).alias("predicted_damage")
    return scored.select("theft_id", "damage", predicted)


def predict_reoffence(
    spark: SparkSession, data_dir: str, year: int = 2024
) -> DataFrame:
    """Predict the probability that each driver fined before `year` is fined again during it.

    The model is trained on the same features as of one year earlier, where the labels are known.
    """
    drivers = materialize(
        read_table(spark, data_dir, "fine")
        .groupBy("driver_id")
        .agg(
            _aggregate_fine_history(year - 1).alias("earlier"),
            _aggregate_fine_history(year).alias("current"),
        )
    )
    train_df, test_df = (
        drivers.select("driver_id", f"{period}.*").where(col("past_fines") > 0)
        for period in ("earlier", "current")
    )
    features = ["lifetime", "last_year", "last_three_years", "quiet_time"]
    scored = learning.estimate_probability(train_df, test_df, features, "fined_again")
    probability = col(ESTIMATE).alias("probability")
    return scored.select("driver_id", "past_fines", probability, "fined_again")


def forecast_daily_fines(
    spark: SparkSession,
    data_dir: str,
    year: int = 2024,
    since: date = date(2015, 1, 1),
    max_growth: float = 10.0,
) -> DataFrame:
    """Forecast daily fine counts for `year` from the trend and weekly and yearly seasonality.

    Forecasts are capped at `max_growth` times the highest past daily count. Pass `inf` for no cap.
    """
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    day = col("fine_date")
    fines = read_table(spark, data_dir, "fine").where(day.between(since, year_end))

    year_offset = datediff(day, lit(year_start)) / 365.25
    features = {"trend": year_offset / 10}
    for weekday in range(1, 7):
        features[f"weekday_{weekday}"] = (F.weekday(day) == weekday).cast("double")
    for harmonic in (1, 2):
        features[f"sine_{harmonic}"] = sin(year_offset * math.tau * harmonic)
        features[f"cosine_{harmonic}"] = cos(year_offset * math.tau * harmonic)

    counts = fines.groupBy(day).agg(F.count("*").alias("actual_fines"))
    daily = create_date_range(spark, since, year_end, "fine_date").join(
        counts, "fine_date", "left"
    )
    features_df = materialize(daily.fillna(0).withColumns(features))
    train_df = features_df.where(day < year_start)
    test_df = features_df.where(day >= year_start)
    scored = learning.estimate_count(
        train_df, test_df, list(features), "actual_fines", max_growth
    )
    return scored.select(day, col(ESTIMATE).alias("forecast_fines"), "actual_fines")


def driver_segments(
    spark: SparkSession, data_dir: str, segments: int = 4, min_fines: int = 5
) -> DataFrame:
    """Cluster repeat offenders by each offence's share of their fines.

    Driver profiles are sparse vectors with one dimension per distinct reason.
    """
    counts = materialize(
        read_table(spark, data_dir, "fine").groupBy("driver_id", "reason").count()
    )
    reasons, num_reasons = materialize_with_count(counts.select("reason").distinct())
    reason_indices = materialize(assign_ids(reasons, "reason", {"place": -1}))
    entries = sort_array(collect_list(struct("place", "count"))).alias("entries")
    shares = transform("entries.count", lambda count: count / col("fines"))
    profile = learning.sparse_vector(num_reasons, col("entries.place"), shares)
    profiles = materialize(
        counts.join(reason_indices, "reason")
        .groupBy("driver_id")
        .agg(F.sum("count").alias("fines"), entries)
        .where(col("fines") >= min_fines)
        .select("driver_id", "fines", profile.alias("profile"))
    )
    clustered = learning.assign_clusters(profiles, "profile", segments)
    return clustered.select("driver_id", "fines", col("cluster").alias("segment"))


def _split_thefts_at_cutoff(
    spark: SparkSession, data_dir: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Build features for thefts of known vehicles, split into before and on or after `cutoff`."""
    theft, vehicle = read_tables(spark, data_dir, "theft", "vehicle")
    raw_age = F.year("theft_date") - col("production_year")
    age = when(raw_age.between(-1, _MAX_AGE), raw_age).otherwise(_TYPICAL_AGE)
    log_damage = log1p(greatest("damage", lit(0)))
    thefts = materialize(
        theft.join(vehicle, "vin").select(
            "theft_id",
            "theft_date",
            "damage",
            "vehicle_type",
            "model",
            substring_index("place", ",", 1).alias("town"),
            (_clip(age, 0, 40) / 10).alias("age"),
            # Depreciation levels off for old vehicles.
            (_clip(age - 25, 0, 15) / 10).alias("old_age"),
            log_damage.alias("log_damage"),
            (_clip(log_damage, 5, 14) / 3).alias("value"),
            (col("status") == FOUND).alias("recovered"),
        )
    )
    is_before_cutoff = col("theft_date") < cutoff
    return thefts.where(is_before_cutoff), thefts.where(~is_before_cutoff)


def _aggregate_fine_history(year: int) -> Column:
    """Aggregate a driver's fines into features as of the start of `year` and a reoffence label."""
    years_before = year - F.year("fine_date")
    past_fines = count_if(years_before > 0)
    last_fine_date = F.max(when(years_before > 0, col("fine_date")))
    return struct(
        past_fines.alias("past_fines"),
        log1p(past_fines).alias("lifetime"),
        log1p(count_if(years_before == 1)).alias("last_year"),
        log1p(count_if(years_before.between(1, 3))).alias("last_three_years"),
        log1p(datediff(lit(date(year, 1, 1)), last_fine_date) / 365).alias(
            "quiet_time"
        ),
        bool_or(years_before == 0).alias("fined_again"),
    )


def _clip(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
