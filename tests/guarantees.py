"""Brute-force pandas checks of the guarantees made by estimates, samples and fitted models.

Each check takes a query's result and a function that runs SQL on the input tables.
"""

import numpy as np
import pandas as pd
import pytest

MONTH_INDEX_SQL = "date_diff('month', DATE '2014-01-01', period)"


def approx_ticket_quantiles(result, sql):
    tickets = pd.concat(
        sql(
            f"""SELECT year(period) AS yr, '{c}' AS channel, 1e6 * {c}_value::DOUBLE / {c}_volume::DOUBLE AS ticket
                FROM payments WHERE {c}_value IS NOT NULL AND {c}_volume > 0"""
        )
        for c in ("cheque", "mobile")
    )
    groups = {
        key: group.to_numpy()
        for key, group in tickets.groupby(["yr", "channel"]).ticket
    }
    assert sorted(zip(result.yr, result.channel, result.pct)) == [
        (*k, p) for k in groups for p in (10, 25, 50, 90, 99)
    ]
    for row in result.itertuples():
        group = groups[row.yr, row.channel]
        ties = np.isclose(group, row.ticket, rtol=1e-12, atol=0)
        n_below = ((group < row.ticket) & ~ties).sum()
        assert row.n_tickets == len(group) and ties.any()
        assert 100 * n_below <= (row.pct + 1) * len(group) and 100 * (
            n_below + ties.sum()
        ) >= (row.pct - 1) * len(group)
    assert (
        result.sort_values("pct")
        .groupby(["yr", "channel"])
        .ticket.is_monotonic_increasing.all()
    )


def approx_refetch_overlap(result, sql):
    exact = sql("""
        WITH fetched AS (SELECT *, date_trunc('month', fetched_at) AS m FROM parsed_records),
        marked AS (SELECT *, m = min(m) OVER (PARTITION BY metric, entity_id, period) AS is_new FROM fetched)
        SELECT metric, m, count(*) AS n_rows,
               count(DISTINCT (entity_id, period)) FILTER (period IS NOT NULL) AS figures,
               sum(count(DISTINCT (entity_id, period)) FILTER (period IS NOT NULL AND is_new))
                   OVER (PARTITION BY metric ORDER BY m)::BIGINT AS figures_to_date
        FROM marked GROUP BY metric, m ORDER BY metric, m""")
    result = result.sort_values(["metric", "fetch_month"], ignore_index=True)
    assert list(result.metric) == list(exact.metric) and list(result.n_rows) == list(
        exact.n_rows
    )
    for name in ("figures", "figures_to_date"):
        assert (
            abs(result[f"approx_{name}"] - exact[name])
            <= np.maximum(2, 0.05 * exact[name])
        ).all()


def audit_sample(result, sql):
    records = sql(
        """SELECT DISTINCT entity_id, metric, source, pos, fetched_at, period_raw, value_raw,
                            period IS NOT NULL AND value IS NOT NULL AS is_valid FROM parsed_records"""
    )
    assert len(result.merge(records)) == len(result.drop_duplicates()) == len(result)
    for (metric, is_valid), stratum in records.groupby(["metric", "is_valid"]):
        sample = result[(result.metric == metric) & (result.is_valid == is_valid)]
        assert len(sample) == min(100, len(stratum)) and set(sample.stratum_size) == {
            len(stratum)
        }
        for column in ("entity_id", "fetched_at", "pos"):
            shares = [
                rows[column].value_counts(normalize=True) for rows in (sample, stratum)
            ]
            assert (
                np.ptp(shares[0].sub(shares[1], fill_value=0).sort_index().cumsum())
                <= 0.3
            )


def load_share_profiles(sql):
    shares = sql(
        """SELECT entity_id, year(period) AS yr,
                           sum(mobile_value)::DOUBLE / sum(mobile_value + cheque_value)::DOUBLE AS share
                    FROM payments WHERE cheque_value > 0 AND mobile_value > 0 GROUP BY ALL"""
    )
    return (
        shares.pivot(index="entity_id", columns="yr", values="share")
        .reindex(columns=range(2019, 2025))
        .dropna()
    )


def assert_nearest(result, points, k=5):
    assert len(result) == len(points) * min(k, len(points) - 1)
    for entity, peers in result.sort_values("place").groupby("entity_id"):
        distances = np.sqrt(
            ((points.drop(entity) - points.loc[entity]) ** 2).sum(axis=1)
        )
        assert (
            list(peers.place) == list(range(1, len(peers) + 1))
            and peers.peer_id.is_unique
        )
        assert list(peers.index) == list(
            peers.sort_values(["distance", "peer_id"]).index
        )
        np.testing.assert_allclose(peers.distance, distances[peers.peer_id], atol=1e-12)
        np.testing.assert_allclose(peers.distance, distances.nsmallest(k), atol=1e-12)


def similar_entities(result, sql):
    assert_nearest(result, load_share_profiles(sql))


def assert_clustered(result, points):
    assert sorted(result.entity_id) == sorted(points.index)
    if points.empty:
        return
    result = result.set_index("entity_id").loc[points.index]
    centroids = points.groupby(result.cluster_no).mean()
    distances = np.sqrt(
        ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    )
    assert (
        list(centroids.index) == [1, 2, 3, 4][: len(points.round(13).drop_duplicates())]
    )
    assert centroids.mean(axis=1).round(12).is_monotonic_increasing
    np.testing.assert_allclose(result.mean_share, points.mean(axis=1))
    np.testing.assert_allclose(
        result.distance,
        distances[np.arange(len(points)), result.cluster_no - 1],
        atol=1e-12,
    )
    assert (result.distance <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    quartiles = np.array_split(
        points.loc[result.sort_values(["mean_share", "entity_id"]).index].to_numpy(), 4
    )
    assert (result.distance**2).sum() <= sum(
        ((q - q.mean(axis=0)) ** 2).sum() for q in quartiles if len(q)
    ) + 1e-12


def transition_clusters(result, sql):
    assert_clustered(result, load_share_profiles(sql))


def trend_break(result, sql):
    points = sql(
        f"""SELECT entity_id, {MONTH_INDEX_SQL} AS t, ln(sum(cheque_volume)::DOUBLE) AS y FROM payments
                     GROUP BY entity_id, t HAVING sum(cheque_volume) > 0 ORDER BY t"""
    )
    series = {
        key: rows
        for key, rows in points.groupby("entity_id")
        if len(rows) >= 36 and rows.y.nunique() > 1
    }
    assert sorted(result.entity_id) == sorted(series)
    for row in result.itertuples():
        t = series[row.entity_id].t.to_numpy()
        y = series[row.entity_id].y.to_numpy()
        fits = []
        for start in t[12:-11]:
            design = np.column_stack([np.ones(len(t)), t, t >= start])
            coefs = np.linalg.lstsq(design, y)[0]
            fits.append(
                (
                    round(np.sqrt(np.mean((y - design @ coefs) ** 2)), 11),
                    start,
                    100 * np.expm1(coefs[2]),
                )
            )
        month = (row.break_month.year - 2014) * 12 + row.break_month.month - 1
        assert (row.rmse, month, row.step_pct, row.n_points) == pytest.approx(
            (*min(fits), len(t)), rel=1e-7, abs=1e-9
        )


def adoption_curve_fit(result, sql):
    points = sql(f"""SELECT entity_id, {MONTH_INDEX_SQL} AS t,
                            mobile_value::DOUBLE / (mobile_value + cheque_value)::DOUBLE AS share
                     FROM payments WHERE cheque_value > 0 AND mobile_value > 0""")
    series = {
        key: rows for key, rows in points.groupby("entity_id") if rows.t.nunique() >= 24
    }
    assert sorted(result.entity_id) == sorted(series)
    for row in result.itertuples():
        t = series[row.entity_id].t.to_numpy()
        share = series[row.entity_id].share.to_numpy()
        curve = row.max_share * logistic(row.rate * (t - row.midpoint))
        assert (
            0.01 <= row.max_share <= 1
            and 0.001 <= row.rate <= 1
            and -120 <= row.midpoint <= 360
        )
        assert row.n_points == len(t) and row.rmse == pytest.approx(
            np.sqrt(np.mean((share - curve) ** 2)), abs=1e-12
        )
        assert row.rmse <= 0.0001 + 1.02 * grid_search_rmse(t, share), row


def logistic(x):
    return np.exp(-np.logaddexp(0, -np.maximum(x, -300)))


def grid_search_rmse(t, share):
    """Return the best logistic-fit RMSE from a coarse-to-fine grid search over rate and midpoint."""
    lower_bound = np.array([np.log(0.001), -120])
    upper_bound = np.array([0, 360])
    low, high = lower_bound, upper_bound
    for size in (61, 15, 15, 15, 15):
        grid = np.stack(np.meshgrid(*np.linspace(low, high, size).T)).reshape(2, -1).T
        curves = logistic(np.exp(grid[:, :1]) * (t - grid[:, 1:]))
        max_shares = np.clip(curves @ share / (curves**2).sum(axis=1), 0.01, 1)
        errors = np.sqrt(((max_shares[:, None] * curves - share) ** 2).mean(axis=1))
        best = grid[errors.argmin()]
        radius = 2 * (high - low) / size
        low = np.maximum(lower_bound, best - radius)
        high = np.minimum(upper_bound, best + radius)
    return errors.min()


def substitution_panel_fit(result, sql):
    points = sql(
        f"""SELECT entity_id, {MONTH_INDEX_SQL} AS t, ln(mobile_volume::DOUBLE) AS x, ln(cheque_volume::DOUBLE) AS y
                     FROM payments WHERE cheque_volume > 0 AND mobile_volume > 0"""
    )
    (row,) = result.itertuples(index=False)
    assert row[:3] == (len(points), points.entity_id.nunique(), points.t.nunique())
    if points.empty:
        assert pd.isna(row.elasticity) and pd.isna(row.rmse)
        return
    columns = pd.concat(
        [points[["y", "x"]], pd.get_dummies(points.t, dtype=float)], axis=1
    )
    centred = (columns - columns.groupby(points.entity_id).transform("mean")).to_numpy()
    coefs, _, rank, _ = np.linalg.lstsq(centred[:, 1:], centred[:, 0], rcond=1e-9)
    assert row.rmse == pytest.approx(
        np.sqrt(np.mean((centred[:, 0] - centred[:, 1:] @ coefs) ** 2)), abs=1e-9
    )
    if rank > np.linalg.matrix_rank(centred[:, 2:], tol=1e-9):
        assert row.elasticity == pytest.approx(coefs[0], abs=1e-9)
    else:
        assert pd.isna(row.elasticity)


def volume_forecast(result, sql):
    expected = sql(
        """
        WITH months AS (
            SELECT entity_id, channel, make_date(2025, month(period), 1) AS period,
                   sum(volume) FILTER (year(period) = 2025) AS actual,
                   sum(volume) FILTER (year(period) = 2024) AS baseline
            FROM payments UNPIVOT (volume FOR channel IN (cheque_volume AS cheque, mobile_volume AS mobile))
            GROUP BY ALL)
        SELECT * FROM months WHERE baseline > 0 QUALIFY count(*) OVER (PARTITION BY entity_id, channel) = 12"""
    )
    assert len(result.merge(expected)) == len(expected) == len(result)
    assert (np.isfinite(result.forecast) & (result.forecast >= 0)).all()
    scored = (
        result[["forecast", "actual", "baseline"]].astype(float).query("actual > 0")
    )
    errors = (scored.div(scored.actual, axis=0) - 1).abs().median()
    assert len(scored) < 500 or errors.forecast <= 0.8 * errors.baseline


def crossover_likelihood(result, sql):
    cases = sql(
        """
        WITH years AS (
            SELECT entity_id, year(period) AS yr, bool_or(mobile_value > cheque_value) AS ahead FROM payments
            WHERE mobile_value IS NOT NULL AND cheque_value IS NOT NULL GROUP BY ALL)
        SELECT this.entity_id, this.yr, later.ahead AS crossed
        FROM years this JOIN years later ON later.entity_id = this.entity_id AND later.yr = this.yr + 1
        WHERE NOT EXISTS (FROM years WHERE entity_id = this.entity_id AND yr <= this.yr AND ahead)"""
    )
    assert (
        len(result.merge(cases[cases.yr >= 2022]))
        == (cases.yr >= 2022).sum()
        == len(result)
    )
    assert result.probability.between(0, 1).all()
    pos_probs, neg_probs = (
        result.probability[result.crossed == outcome].to_numpy()
        for outcome in (True, False)
    )
    if min(len(pos_probs), len(neg_probs)) >= 10:
        auc = (np.sign(pos_probs[:, None] - neg_probs).mean() + 1) / 2
        assert auc >= (0.85 if min(len(pos_probs), len(neg_probs)) >= 100 else 0.7)
    if min(len(pos_probs), len(neg_probs)) >= 100:
        base_rate = cases.crossed[cases.yr <= 2021].mean()
        assert ((result.probability - result.crossed) ** 2).mean() < (
            (base_rate - result.crossed) ** 2
        ).mean()


def seasonal_adjustment(result, sql):
    monthly_totals = sql(
        """SELECT entity_id, metric, date_trunc('month', period)::DATE AS period, sum(value) AS value
                    FROM observations_long GROUP BY ALL"""
    )
    assert len(result.merge(monthly_totals)) == len(monthly_totals) == len(result)
    assert result.drop(columns="trend").notna().all(axis=None)
    is_multiplicative = result.model == "multiplicative"
    reconstructed = np.where(
        is_multiplicative,
        result.adjusted * result.seasonal,
        result.adjusted + result.seasonal,
    )
    tolerance = 1e-9 * np.where(
        is_multiplicative, abs(reconstructed), abs(reconstructed) + abs(result.seasonal)
    )
    assert (abs(reconstructed - result.value.astype(float)) <= tolerance).all()
