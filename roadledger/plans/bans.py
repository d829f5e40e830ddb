"""Driving ban reports, covering both manual and automatic bans.

A ban covers `duration` days, starting on its date. Dates are handled as epoch days, since a
ten-digit duration would overflow Spark's date range.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from roadledger.functions.dates import from_epoch_day, to_epoch_day
from roadledger.operators.frames import create_date_range, union_all
from roadledger.operators.intervals import count_covering_intervals, merge_intervals
from roadledger.operators.ordered import OrderedGroups, running_total
from roadledger.registry.ledger import all_bans
from roadledger.runtime.scratch import materialize
from roadledger.sources.tables import read_tables


def ban_periods(
    spark: SparkSession, data_dir: str, until: date = date(2024, 12, 31)
) -> DataFrame:
    """Merge each driver's overlapping and adjacent bans into continuous periods, up to `until`."""
    bans = all_bans(*read_tables(spark, data_dir, "person", "fine", "ban"))
    return _merge_ban_intervals(_get_ban_intervals(bans, until)).select(
        "driver_id",
        from_epoch_day(col("first")).alias("start_date"),
        from_epoch_day(col("last")).alias("end_date"),
        col("weight").alias("bans"),
    )


def fines_during_ban(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fines issued while the driver had an active ban that started on an earlier day.

    A ban triggered by the fine never counts, but an earlier-dated ban does even if entered later.
    """
    person, fine, ban = read_tables(spark, data_dir, "person", "fine", "ban")
    ban_intervals = _get_ban_intervals(all_bans(person, fine, ban), date.max)
    after_first_day = ban_intervals.withColumn("first", col("first") + 1)
    fines = fine.select("fine_id", "driver_id", "fine_date")
    fine_day = to_epoch_day(col("fine_date"))
    with_ban_counts = count_covering_intervals(
        fines, after_first_day, "driver_id", fine_day, "fine_id", "active_bans"
    )
    return with_ban_counts.where(col("active_bans") > 0)


def banned_drivers_daily(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2015, 1, 1),
    end: date = date(2024, 12, 31),
) -> DataFrame:
    """Count banned drivers, active bans and new bans for each day in a date range.

    To avoid exploding bans into one row per day, each emits +1 on its first day and -1 on the day
    after its last. The counts are running totals of these deltas, aggregated per day.
    """
    bans = all_bans(*read_tables(spark, data_dir, "person", "fine", "ban"))
    first_day = to_epoch_day(lit(start))
    ban_intervals = materialize(
        _get_ban_intervals(bans, end).where(col("last") >= first_day)
    )

    def to_deltas(intervals: DataFrame, delta_col: str) -> DataFrame:
        start_delta = struct(
            greatest("first", first_day).alias("day"), lit(1).alias(delta_col)
        )
        end_delta = struct((col("last") + 1).alias("day"), lit(-1).alias(delta_col))
        return intervals.select(inline(array(start_delta, end_delta)))

    event_dfs = [
        create_date_range(spark, start, end, "date").select(
            to_epoch_day(col("date")).alias("day")
        ),
        to_deltas(_merge_ban_intervals(ban_intervals), "drivers"),
        to_deltas(ban_intervals, "bans"),
        ban_intervals.select(col("first").alias("day"), lit(1).alias("new")),
    ]
    daily_deltas = materialize(
        union_all(event_dfs)
        .groupBy(from_epoch_day(col("day")).alias("report_date"))
        .agg(
            F.sum("drivers").alias("drivers"),
            F.sum("bans").alias("bans"),
            count("new").alias("new_bans"),
        )
        .where(col("report_date").between(start, end))
    )
    daily_totals = OrderedGroups.of(daily_deltas, [], ["report_date"]).annotate(
        banned_drivers=running_total(col("drivers")),
        active_bans=running_total(col("bans")),
    )
    return daily_totals.rows.select(
        "report_date", "banned_drivers", "active_bans", "new_bans"
    )


def _get_ban_intervals(bans: DataFrame, until: date) -> DataFrame:
    """Return each ban's `first` and `last` epoch day, clipped to `until`. Drop empty intervals."""
    first_day = to_epoch_day(col("ban_date"))
    last_day = least(first_day + col("duration") - 1, to_epoch_day(lit(until)))
    intervals = bans.select(
        "driver_id", first_day.alias("first"), last_day.alias("last")
    )
    return intervals.where(col("first") <= col("last"))


def _merge_ban_intervals(intervals: DataFrame) -> DataFrame:
    return merge_intervals(
        intervals.withColumn("weight", lit(1)), "driver_id", max_gap=lit(1)
    )
