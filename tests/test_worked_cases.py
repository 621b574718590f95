"""Small test cases with hand-calculated expected results."""

import pytest

from crosscurrent.operators import revisions, rollups, tickets
from tests.support import rows, table


def make_cheque_payments(spark, *monthly_rows):
    return table(spark, "payments", [(*row, None, None) for row in monthly_rows])


def test_missing_volume_inflates_average_ticket_size(spark):
    payments_df = make_cheque_payments(
        spark,
        (1, "2020-01-01", 10, 20),
        (1, "2020-02-01", None, 5),
        (1, "2021-01-01", 1, 1),
    )
    assert rows(tickets.unmatched_ticket_bias(payments_df)) == [
        (1, "cheque", 2020, 1, 2.5e6, 2e6, pytest.approx(25))
    ]


def test_value_change_decomposes_into_volume_and_ticket_size_effects(spark):
    # Volume 10 -> 20, ticket size 2 -> 3: volume effect = 10 * 2.5 (mean size), size effect = 1 * 15 (mean volume).
    yearly_measures = [(2020, 10, 20), (2021, 20, 60)]
    payments_df = make_cheque_payments(
        spark,
        *[
            (1, f"{year}-{month:02}-01", *measures)
            for year, *measures in yearly_measures
            for month in range(1, 13)
        ],
    )
    assert rows(tickets.decompose_value_change(payments_df)) == [
        (1, "cheque", 2021, 12 * 40, 12 * 25, 12 * 15)
    ]


def test_refetches_are_counted_by_observation_age(spark):
    values_by_fetch_date = {
        "2020-02-01": "5",
        "2020-03-01": "6",
        "2020-04-01": "6",
        "2020-05-01": "",
        "2021-01-01": "4",
    }
    raw_rows = [
        (1, "m", day, day, 0, "2020-01", value, day)
        for day, value in values_by_fetch_date.items()
    ]
    records_df = table(spark, "raw_records", raw_rows)
    assert rows(revisions.revisions_by_age(records_df)) == [
        ("m", 0, 2, 1, 0, 50),
        ("m", 1, 1, 0, 1, 100),
    ]


def test_national_rollup_sums_entities_before_computing_ratios(spark):
    payments_df = make_cheque_payments(
        spark, (1, "2020-01-01", 1, 9), (2, "2020-01-01", 3, 1), (2, "2021-06-01", 3, 1)
    )
    assert rows(rollups.national_years(payments_df)) == [
        (2020, 1, 4, None, None, None, 2_500_000, None),
        (2021, 1, 3, -25, None, None, 333_333, None),
    ]
