"""Tests for the standard analyses, using a dataset small enough to verify by hand."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crosscurrent.models import adoption, seasonality, trends
from crosscurrent.operators import channels, crossovers, growth, quality, tickets
from crosscurrent.plans.analysis import ANALYSES, run_analyses
from crosscurrent.sources.inputs import load
from tests.awkward import month
from tests.expectations import assert_same_rows
from tests.support import read_published, rows, table

MONTHLY_ROWS = [
    ("2018-12-01", 100, 50, None, None),
    ("2019-01-01", 80, 48, None, 10),
    ("2019-02-01", 80, 48, 1000, 48),
    ("2019-03-01", 40, 30, 1500, 45),
    ("2020-01-01", 50, 40, 2000, 39),
    ("2020-02-01", 50, 35, 3000, 60),
    ("2022-01-01", 0, 0, 4000, 70),
    ("2023-01-01", 10, 9, 6000, 90),
]


@pytest.fixture(scope="module")
def wide(spark):
    return table(spark, "payments", [(1, *row) for row in MONTHLY_ROWS]).drop(
        "entity_id"
    )


@pytest.fixture(scope="module")
def results(wide, tmp_path_factory):
    return run_analyses(wide, str(tmp_path_factory.mktemp("analysis")), by=())


def test_growth_skips_missing_years_and_is_null_after_zero(results):
    assert rows(results["annual_growth"]) == [
        (2018, 1, 100, None, None, None),
        (2019, 3, 200, 100.0, 2500, None),
        (2020, 2, 100, -50.0, 5000, 100.0),
        (2022, 1, 0, -100.0, 4000, -20.0),
        (2023, 1, 10, None, 6000, 50.0),
    ]


def test_average_ticket_is_ratio_of_sums_scaled_before_rounding(results):
    assert rows(results["average_ticket"]) == [
        (2018, 500000, None),
        (2019, 630000, 41200),
        (2020, 750000, 19800),
        (2022, None, 17500),
        (2023, 900000, 15000),
    ]


def test_volume_index_starts_at_first_month_with_both_volumes(results):
    indexes = [row[1:] for row in rows(results["volume_index"])]
    assert indexes == [
        (100, 100),
        (50, 150),
        (62.5, 200),
        (62.5, 300),
        (0, 400),
        (12.5, 600),
    ]


def test_tie_is_not_a_crossover(results, wide):
    months = [
        crossover_month
        for (crossover_month,) in rows(results["crossover_months"], "crossover_month")
    ]
    assert months == [date(2019, 3, 1), date(2020, 2, 1), date(2022, 1, 1)]
    assert [row[-1] for row in rows(crossovers.marked_values(wide, by=()))] == [
        False
    ] * 3 + [True] + [False] * 4


def test_partial_year_is_reported_dropped_or_compared_like_for_like(spark):
    constant_df = table(
        spark, "payments", [(1, month(t), 1, 1, 1, 1) for t in range(15)]
    )
    assert rows(
        growth.annual_growth(constant_df), "months_in_year", "cheque_yoy_pct"
    ) == [(3, -75), (12, None)]
    assert rows(tickets.complete_year_tickets(constant_df), "yr") == [(2014,)]
    assert rows(
        growth.like_for_like(constant_df, ["cheque"]), "n_months", "growth_pct"
    ) == [(3, 0)]


def test_results_are_stored_in_time_order_with_previews(
    spark, awkward_folder, tmp_path
):
    for name, result in run_analyses(
        load(spark, awkward_folder, "payments"), str(tmp_path)
    ).items():
        groups_per_file = [
            pq.read_table(file).to_pandas().groupby("entity_id")
            for file in result.inputFiles()
        ]
        assert all(
            groups[ANALYSES[name].time].is_monotonic_increasing.all()
            for groups in groups_per_file
        )
        assert (
            sum(map(len, groups_per_file))
            == result.select("entity_id").distinct().count()
        )
    preview = read_published(spark, tmp_path / "volume_index_preview").filter(
        "entity_id = 33"
    )
    assert rows(preview, "row_no", "n_rows") == [
        (row_no, 84) for row_no in (1, 2, 3, 4, 5, 80, 81, 82, 83, 84)
    ]


def test_missing_required_column_fails_before_publishing(wide, tmp_path):
    with pytest.raises(ValueError, match="lacks the columns mobile_value"):
        run_analyses(wide.drop("mobile_value"), str(tmp_path), by=())
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("name", "operator"),
    [
        ("payments", growth.like_for_like),
        ("payments", growth.volume_correlation),
        ("payments", tickets.divergence),
        ("payments", crossovers.lead_spells),
        ("payments", trends.decline),
        ("payments", trends.sharpest_step),
        ("payments", adoption.adoption_curves),
        ("observations_long", growth.trailing_year),
        ("observations_long", growth.long_run_change),
        ("observations_long", quality.spikes),
        ("observations_long", seasonality.seasonal_factors),
    ],
)
def test_single_entity_result_matches_grouped_result(
    spark, awkward_folder, name, operator
):
    def select_first_entity(df):
        return df.filter(F.col("entity_id") == 1).drop("entity_id")

    all_entities_df = load(spark, awkward_folder, name)
    single_entity_rows = operator(select_first_entity(all_entities_df), by=()).collect()
    assert single_entity_rows
    assert_same_rows(
        single_entity_rows, select_first_entity(operator(all_entities_df)).collect()
    )


def test_large_values_do_not_overflow_when_converted_to_baht(spark):
    units = table(
        spark,
        "metric_units",
        [(name, name, "value", "trillion baht", 10**12) for name in "ab"],
    )
    values = {"a": 9 * 10**21, "b": 10**21}
    long_df = table(
        spark,
        "observations_long",
        [
            (1, month(t), *metric_value)
            for t in range(12)
            for metric_value in values.items()
        ],
    )
    mix = channels.channel_mix(long_df, units).select(
        "channel", "baht", "value_share_pct"
    )
    assert_same_rows(mix.collect(), [("a", 108e33, 90.0), ("b", 12e33, 10.0)])
    assert rows(channels.pair_crossovers(long_df, units), "challenger", "n_ahead") == [
        ("a", 12),
        ("b", 0),
    ]
