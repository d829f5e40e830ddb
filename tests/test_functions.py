from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from roadledger.functions.conversion import (
    empty_to_null,
    to_iso_date,
    parse_rounded_integer,
)
from roadledger.functions.dates import hour_start
from roadledger.functions.ratios import exact_mean, percentage, format_percentage
from roadledger.functions.text import ascii_lower, ascii_upper, fold, remove_char_at
from roadledger.runtime.session import temporary_settings
from tests.compare import rows_of
from tests.datasets import frame


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def assert_maps(spark, column_fn, expected, data_type="string"):
    inputs = frame(spark, [(value,) for value in expected], f"value {data_type}")
    assert (
        dict(rows_of(inputs.select("value", column_fn(col("value")).alias("out"))))
        == expected
    )


@pytest.mark.usefixtures("either_ansi_mode")
def test_integer_parsing_rounds_half_away_from_zero(spark):
    valid_cases = {
        "2.5": 3,
        "-2.5": -3,
        "-0.4": 0,
        "+7": 7,
        " 12 ": 12,
        "007": 7,
        "9999.49": 9999,
    }
    long_cases = {"0" * 80 + "4": 4, "1." + "4" * 80: 1, "0." + "9" * 80: 1}
    invalid_inputs = [
        "9999.5",
        "9" * 80,
        "1e3",
        ".5",
        "5.",
        "3,5",
        "- 1",
        "5\n",
        "\t5",
        "٣",
        "",
        None,
    ]
    expected = valid_cases | long_cases | dict.fromkeys(invalid_inputs)
    assert_maps(spark, lambda text: parse_rounded_integer(text, digits=4), expected)


@pytest.mark.usefixtures("either_ansi_mode")
def test_date_parsing_accepts_only_valid_iso_dates(spark):
    valid_inputs = ["0001-01-01", "1582-10-10", "2024-02-29", "9999-12-31"]
    invalid_inputs = [
        "2023-02-29",
        "1900-02-29",
        "0000-01-01",
        "2025-1-7",
        "2025-01-07 ",
        "2025-01-07\n",
    ]
    expected = {
        text: date.fromisoformat(text) for text in valid_inputs
    } | dict.fromkeys(invalid_inputs)
    assert_maps(spark, to_iso_date, expected)


def test_empty_to_null_converts_only_empty_strings(spark):
    assert_maps(spark, empty_to_null, {"": None, None: None, " ": " ", "NULL": "NULL"})


def test_ascii_case_conversion_preserves_non_ascii_characters(spark):
    assert_maps(spark, ascii_upper, {"žaß1": "žAß1"})
    assert_maps(spark, ascii_lower, {"ŽAB": "Žab"})


def test_folding_ignores_case_accents_punctuation_and_unicode_form(spark):
    spellings = ["Ľubomír Šťastný", "lubomir-STASTNY ", "L\u030cubomi\u0301r Stastny"]
    assert_maps(spark, fold, dict.fromkeys(spellings, "lubomirstastny"))


def test_characters_are_removed_by_code_point(spark):
    expected = {0: "a🚗c", 1: "🚗c", 2: "ac", 3: "a🚗"}
    assert_maps(
        spark, lambda position: remove_char_at(lit("a🚗c"), position), expected, "int"
    )


def test_hour_start_preserves_hour_in_dst_gap(spark):
    expected = {
        datetime(2024, 3, 31, 2, 59, 59, 999_999): datetime(2024, 3, 31, 2),
        None: None,
    }
    assert_maps(spark, hour_start, expected, "timestamp_ntz")


@pytest.mark.usefixtures("either_ansi_mode")
def test_format_percentage_matches_decimal_rounding(spark):
    totals = (1, 3, 4, 200, 512, 2560, 200_000_000, 7 * 10**12)
    pairs = [
        (part, total)
        for total in totals
        for part in (0, 1, total // 3, total - 1, total)
    ]
    part, total = col("part"), col("total")
    counts = frame(spark, [*pairs, (0, 0)], "part long, total long")
    percentages = counts.select(format_percentage(part, total), percentage(part, total))
    *results, zero_total_result = rows_of(percentages)

    for (numerator, denominator), (text, _) in zip(pairs, results, strict=True):
        expected = (Decimal(100 * numerator) / denominator).quantize(
            Decimal("0.000001"), ROUND_HALF_UP
        )
        assert text == f"{expected.normalize():f}"
    assert zero_total_result == (None, None)


def test_exact_mean_avoids_64_bit_overflow(spark):
    amounts = frame(spark, [(2**62,)] * 4 + [(None,)], "amount long")
    assert amounts.agg(exact_mean(col("amount"))).first()[0] == 2**62
