"""Sums, means and percentages that defer division to the end and guard against division by zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, count, regexp_replace, try_divide, when


def decimal_sum(value: Column) -> Column:
    """Return the exact sum as a decimal. A billion ten-digit amounts would overflow a long."""
    return F.sum(value.cast("decimal(28,0)"))


def ratio(part: Column, total: Column) -> Column:
    """Return `part / total` as a double, or null if `total` is 0."""
    return try_divide(part.cast("double"), total.cast("double"))


def exact_mean(value: Column) -> Column:
    """Return the mean of an integer column. Unlike `avg`, it doesn't depend on row order."""
    return ratio(decimal_sum(value), count(value))


def percentage(part: Column, total: Column) -> Column:
    """Return `100 * part / total` without rounding, or null if `total` is 0."""
    return ratio(part * 100, total)


def format_percentage(part: Column, total: Column) -> Column:
    """Format a percentage to six decimal places without trailing zeros: 25, 0.5, 33.333333.

    Rounds half up using integer arithmetic, because floating-point error can round ties incorrectly.
    """
    scaled_numerator = part.cast("decimal(20,0)") * 200_000_000 + total
    millionths = when(total > 0, call_function("div", scaled_numerator, total * 2))
    formatted = (
        (millionths.cast("decimal(18,0)") / 1_000_000)
        .cast("decimal(18,6)")
        .cast("string")
    )
    return regexp_replace(formatted, r"[.]?0+\z", "")
