from datetime import date
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crosscurrent.functions.cells import parse_period, parse_value
from tests import brute_force

property_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def parse_cells(spark, parser, cells):
    df = spark.createDataFrame([(cell,) for cell in cells], "cell string")
    return dict(df.select("cell", parser(F.col("cell"))).collect())


def test_parse_period_preserves_day_and_trims_whitespace(spark):
    expected = {
        "2020-01": date(2020, 1, 1),
        " 2020-01-15\n": date(2020, 1, 15),
        "0001-01": date(1, 1, 1),
    }
    assert parse_cells(spark, parse_period, expected) == expected


def test_parse_period_rejects_invalid_dates_and_formats(spark):
    cells = [
        None,
        "",
        "2020",
        "2020-1",
        "2020-13",
        "2020-02-30",
        "2020-Q1",
        "2020/01/15",
        "2020-01-15 junk",
        "0000-01",
    ]
    assert parse_cells(spark, parse_period, cells) == dict.fromkeys(cells)


def test_parse_value_strips_commas_and_rounds_half_away_from_zero(spark):
    expected = {
        "1,234.5": "1234.5",
        "1,2,3": "123",
        "1e3": "1000",
        "\t-5\n": "-5",
        "-0.0000005": "-0.000001",
    }
    assert parse_cells(spark, parse_value, expected) == {
        cell: Decimal(number) for cell, number in expected.items()
    }


def test_parse_value_rejects_placeholders_and_overflows(spark):
    cells = [
        None,
        "",
        "-",
        "n.a.",
        "(5)",
        "NaN",
        "inf",
        "1d",
        "1_000",
        "๑๒",
        "1e22",
        "9" * 22 + ".9999995",
    ]
    assert parse_cells(spark, parse_value, cells) == dict.fromkeys(cells)


def test_parse_value_does_not_fail_or_hang_on_extreme_exponents(spark):
    expected = {
        "0e100": 0,
        "1e-999999999": 0,
        "1e-" + "9" * 400: 0,
        "1e2147483647": None,
        "0." + "0" * 47 + "1e48": 1,
    }
    assert parse_cells(spark, parse_value, expected) == expected


@property_test_settings
@given(st.lists(st.text("0159,.-+e  ", max_size=9), min_size=200, max_size=200))
def test_parse_value_matches_exact_decimal_parsing(spark, cells):
    assert parse_cells(spark, parse_value, cells) == {
        cell: brute_force.value_of(cell) for cell in cells
    }


@property_test_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 2400), st.integers(0, 13), st.integers(0, 32)),
        min_size=200,
        max_size=200,
    )
)
def test_parse_period_matches_reference_date_parsing(spark, date_parts):
    cells = [f"{year:04}-{month:02}-{day:02}" for year, month, day in date_parts]
    assert parse_cells(spark, parse_period, cells) == {
        cell: brute_force.period_of(cell) for cell in cells
    }
