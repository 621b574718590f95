"""Tests that the models recover known parameters, avoid look-ahead bias and handle degenerate data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from crosscurrent.models import likelihood
from crosscurrent.models.adjustment import seasonally_adjust
from crosscurrent.models.adoption import adoption_curves
from crosscurrent.models.clusters import cluster_profiles
from crosscurrent.models.forecast import forecast_errors, forecast_volumes
from crosscurrent.models.panel import fit_substitution_model
from crosscurrent.models.peers import nearest_peers
from crosscurrent.sources.inputs import load
from tests import guarantees
from tests.awkward import figure, month
from tests.expectations import assert_same_rows
from tests.support import rows, table


def make_profiles(spark, points):
    profiles_pdf = (
        pd.DataFrame(np.array(points, float))
        .add_prefix("share_")
        .rename_axis("entity_id")
    )
    return spark.createDataFrame(profiles_pdf.reset_index()), profiles_pdf


def test_nearest_peers_are_exact_across_cells_with_duplicate_profiles(spark):
    rng = np.random.default_rng(0)
    skewed_points = rng.random((400, 6)) ** 3
    grid_points = rng.integers(0, 3, (200, 6)) / 2
    profiles_df, profiles_pdf = make_profiles(
        spark, rng.permutation([*skewed_points, *grid_points, *[[0.2] * 6] * 300])
    )
    guarantees.assert_nearest(
        nearest_peers(profiles_df, cell_size=16).toPandas(), profiles_pdf
    )


@pytest.mark.parametrize("count", [1, 2, 6])
def test_nearest_peers_returns_all_other_entities_for_small_inputs(spark, count):
    profiles_df, profiles_pdf = make_profiles(
        spark, [[i / 10, 0] for i in range(count)]
    )
    guarantees.assert_nearest(nearest_peers(profiles_df).toPandas(), profiles_pdf)


@pytest.mark.parametrize(
    "listed",
    [
        [[0.1, 0.1]] * 9,
        [[0.1, 0.2], [0.3, 0.1]],
        [[0.5, 0.5]] * 300 + [[0.6, 0.6], [0.7, 0.7], [0.9, 0.9]],
        [[0.1, 0.9], [0.9, 0.1], [0.3, 0.7], [0.7, 0.3]] * 4,
    ],
    ids=["all equal", "fewer than clusters", "one dominant profile", "equal means"],
)
def test_degenerate_profiles_use_as_many_clusters_as_possible(spark, listed):
    profiles_df, profiles_pdf = make_profiles(spark, listed)
    guarantees.assert_clustered(
        cluster_profiles(profiles_df).members.toPandas(), profiles_pdf
    )


def test_clusters_do_not_depend_on_partitioning(spark):
    profiles_df, _ = make_profiles(
        spark, np.sort(np.random.default_rng(1).random((60, 3)))
    )
    coalesced = cluster_profiles(profiles_df.coalesce(1))
    repartitioned = cluster_profiles(profiles_df.repartition(7))
    assert rows(coalesced.members) == rows(repartitioned.members) and rows(
        coalesced.centres
    ) == rows(repartitioned.centres)
    assert rows(coalesced.centres, "cluster_no", "n_entities") == rows(
        coalesced.members.groupBy("cluster_no").count()
    )


def test_known_adoption_curves_are_recovered(spark):
    rng = np.random.default_rng(2)
    curve_params = np.column_stack(
        [
            rng.uniform(0.05, 1, 80),
            np.geomspace(0.002, 1, 80),
            rng.uniform(-20, 200, 80),
        ]
    )
    shares = [
        (entity, t, ceiling * guarantees.logistic(rate * (t - midpoint)))
        for entity, (ceiling, rate, midpoint) in enumerate(curve_params)
        for t in range(36, 140, 2)
    ]
    payments_df = table(
        spark,
        "payments",
        [
            (n, month(t), 1, figure(1e6 * (1 - s)), 1, figure(1e6 * s))
            for n, t, s in shares
        ],
    )
    errors = rows(adoption_curves(payments_df), "rmse")
    assert len(errors) > 70 and errors[-1][0] < 1e-4


def make_panel(spark, mobile_volume):
    """Build an unbalanced panel with an elasticity of -0.4 and two entity groups that have no months in common."""
    rng, panel_rows = np.random.default_rng(3), []
    time_effects = rng.normal(0, 0.5, 40)
    for entity in range(12):
        entity_effect = rng.normal(12, 1)
        start = entity % 3 + 20 * (entity % 2)
        for t in range(start, start + 4):
            x = mobile_volume(entity, t)
            panel_rows.append(
                (
                    entity,
                    month(t),
                    figure(math.exp(entity_effect + time_effects[t]) * x**-0.4),
                    None,
                    x,
                    None,
                )
            )
    return table(spark, "payments", panel_rows)


@pytest.mark.parametrize("max_direct_months", [600, 0], ids=["direct", "iterative"])
def test_panel_fit_recovers_known_elasticity(spark, max_direct_months):
    fit_df = fit_substitution_model(
        make_panel(spark, lambda e, t: 1 + (7 * e + t * t) % 11),
        max_direct_months=max_direct_months,
    )
    assert tuple(fit_df.first()) == pytest.approx((48, 12, 12, -0.4, 0), abs=1e-9)


@pytest.mark.parametrize(
    "mobile_volume",
    [lambda e, t: (e + 1) * (t + 3), lambda e, t: 7],
    ids=["separable", "flat"],
)
def test_elasticity_is_null_when_absorbed_by_fixed_effects(spark, mobile_volume):
    fit_df = fit_substitution_model(make_panel(spark, mobile_volume))
    assert tuple(fit_df.first()) == pytest.approx((48, 12, 12, None, 0), abs=1e-9)


def test_forecasts_do_not_leak_target_year_and_beat_baseline(spark, sample_folder):
    payments_df = load(spark, sample_folder, "payments")
    forecasts_df = forecast_volumes(payments_df, 2025)
    holdout_forecasts_df = forecast_volumes(
        payments_df.filter(F.year("period") < 2025), 2025
    )
    assert rows(forecasts_df.drop("actual")) == rows(
        holdout_forecasts_df.drop("actual")
    )
    assert all(
        row.forecast_error < 0.8 * row.baseline_error
        for row in forecast_errors(forecasts_df).collect()
    )


def test_saved_model_scores_unlabelled_year(spark, sample_folder, tmp_path):
    payments_df = load(spark, sample_folder, "payments")
    cases_df = likelihood.yearly_cases(payments_df)
    model = likelihood.train(cases_df.filter("yr <= 2021"))
    model.save(str(tmp_path / "model"))
    unlabelled_df = likelihood.yearly_cases(
        payments_df.filter(F.year("period") <= 2022)
    ).filter("yr = 2022")
    scores = likelihood.score(
        LogisticRegressionModel.load(str(tmp_path / "model")), unlabelled_df
    ).collect()
    assert {row.crossed for row in scores} == {None}
    labelled_scores = likelihood.score(model, cases_df.filter("yr = 2022")).collect()
    assert_same_rows([row[:3] for row in scores], [row[:3] for row in labelled_scores])


def test_seasonal_adjustment_handles_drift_level_shift_outlier_and_gaps(spark):
    t = np.setdiff1d(np.arange(144), [20, 21, 22, 100])
    seasonal = (0.1 + 0.1 * t / 144) * np.sin(t * np.pi / 6) + 0.08 * (t % 12 == 11)
    trend = 5 + 0.01 * t - 0.7 * (t >= 70)
    log_values = (
        trend
        + seasonal
        + np.random.default_rng(4).normal(0, 0.01, len(t))
        + math.log(10) * (t == 40)
    )
    series = {"multiplicative": np.exp(log_values), "additive": log_values - 5.5}
    observations = [
        (1, month(int(m)), name, figure(v))
        for name, values in series.items()
        for m, v in zip(t, values)
    ]
    adjusted_pdf = (
        seasonally_adjust(table(spark, "observations_long", observations))
        .orderBy("period")
        .toPandas()
    )
    for name, metric_pdf in adjusted_pdf.groupby("metric"):
        to_log_scale = (
            np.log if name == "multiplicative" else lambda column: column + 5.5
        )
        assert set(metric_pdf.model) == {name}
        assert (list(t[metric_pdf.is_level_shift]), list(t[metric_pdf.is_outlier])) == (
            [70],
            [40],
        )
        assert (
            np.abs(to_log_scale(metric_pdf.adjusted) - (log_values - seasonal)).mean()
            < 0.015
        )
        assert np.abs(to_log_scale(metric_pdf.trend) - trend).mean() < 0.02
