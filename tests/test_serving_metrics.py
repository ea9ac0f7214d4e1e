"""Served-prediction scores against a brute-force pandas computation."""

import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest

from voltide.plans import serving

Z = 1.959964


def _pairs(root):
    panel = pd.read_parquet(os.path.join(root, "panel_history.parquet")).drop_duplicates()
    panel = panel.sort_values(["venue", "symbol", "date"])
    parts = []
    for _, g in panel.groupby(["venue", "symbol"]):
        g = g.copy()
        prev = g.close.shift()
        lr = np.where((g.close > 0) & (prev > 0), np.log(g.close / prev), np.nan)
        g["vol"] = pd.Series(lr, index=g.index).ewm(span=5).std()
        parts.append(g[["venue", "symbol", "date", "vol"]])
    vol = pd.concat(parts)
    vol["date"] = pd.to_datetime(vol["date"])
    req = pd.read_parquet(os.path.join(root, "score_requests.parquet"))
    req["symbol"] = req.symbol.str.strip().str.upper()
    ok = req.as_of.fillna("").str.fullmatch(r"\d{4}-\d{2}-\d{2}")
    req = req[ok].copy()
    req["as_of_date"] = pd.to_datetime(req.as_of, format="%Y-%m-%d", errors="coerce")
    req = req.dropna(subset=["as_of_date"])
    sp = pd.read_parquet(os.path.join(root, "served_predictions.parquet"))
    sp = sp.sort_values(["served_at", "prediction_id"]).drop_duplicates(["request_id", "kind"])
    m = sp.merge(req[["request_id", "venue", "symbol", "as_of_date"]], on="request_id")
    rows = []
    by_series = {k: g.sort_values("date") for k, g in vol.groupby(["venue", "symbol"])}
    for r in m.itertuples():
        g = by_series.get((r.venue, r.symbol))
        if g is None:
            continue
        if r.kind == "nowcast":
            hit = g[g.date == r.as_of_date]
        else:
            hit = g[g.date > r.as_of_date].head(1)
        if len(hit) and not np.isnan(hit.vol.iloc[0]):
            rows.append((r.kind, r.model_version, r.volatility, r.low, r.high, hit.vol.iloc[0]))
    return pd.DataFrame(rows, columns=["kind", "model_version", "pred", "low", "high", "actual"])


@pytest.fixture(scope="module")
def pairs(small):
    return _pairs(small)


def test_regression_metrics(spark, small, pairs):
    got = serving.served_regression_metrics(spark, small).toPandas().set_index(["kind", "model_version"])
    assert len(got) == pairs.groupby(["kind", "model_version"]).ngroups
    for (k, v), g in pairs.groupby(["kind", "model_version"]):
        e = g.actual - g.pred
        sst = ((g.actual - g.actual.mean()) ** 2).sum()
        row = got.loc[(k, v)]
        assert row.n == len(g)
        assert math.isclose(row.rmse, math.sqrt((e ** 2).mean()), rel_tol=1e-9)
        assert math.isclose(row.mae, e.abs().mean(), rel_tol=1e-9)
        assert math.isclose(row.r2, 1 - (e ** 2).sum() / sst, rel_tol=1e-9, abs_tol=1e-12)


def test_coverage_and_gaussian_scores(spark, small, pairs):
    cov = serving.served_interval_coverage(spark, small).toPandas().set_index(["kind", "model_version"])
    gs = serving.served_gaussian_scores(spark, small).toPandas().set_index(["kind", "model_version"])
    for (k, v), g in pairs.groupby(["kind", "model_version"]):
        inside = ((g.low <= g.actual) & (g.actual <= g.high)).mean()
        assert math.isclose(cov.loc[(k, v)].coverage, inside, rel_tol=1e-12)
        s = (g.high - g.low) / (2 * Z)
        keep = s > 0
        z = (g.actual[keep] - g.pred[keep]) / s[keep]
        nll = (0.5 * math.log(2 * math.pi) + np.log(s[keep]) + 0.5 * z ** 2).mean()
        cdf = 0.5 * (1 + np.vectorize(math.erf)(z / math.sqrt(2)))
        pdf = np.exp(-0.5 * z ** 2) / math.sqrt(2 * math.pi)
        crps = (s[keep] * (z * (2 * cdf - 1) + 2 * pdf - 1 / math.sqrt(math.pi))).mean()
        assert math.isclose(gs.loc[(k, v)].nll, nll, rel_tol=1e-9)
        assert math.isclose(gs.loc[(k, v)].crps, crps, rel_tol=1e-9)


def test_calibration_picks_closest_factor(spark, small, pairs):
    got = serving.interval_scale_calibration(spark, small).toPandas().set_index(["kind", "model_version"])
    for (k, v), g in pairs.groupby(["kind", "model_version"]):
        s = (g.high - g.low) / (2 * Z)
        best = None
        for j in range(50):
            f = 1 + 2 * j / 49
            c = ((g.pred - Z * f * s <= g.actual) & (g.actual <= g.pred + Z * f * s)).mean()
            gap = abs(round(c * len(g)) * 100 - 95 * len(g))
            if best is None or gap < best[0]:
                best = (gap, f, c)
        assert math.isclose(got.loc[(k, v)].factor, best[1], rel_tol=1e-12)
        assert math.isclose(got.loc[(k, v)].coverage_after, best[2], rel_tol=1e-12)


def test_leaderboard_order(spark, small):
    lb = serving.served_model_leaderboard(spark, small).toPandas()
    for _, g in lb.groupby("kind"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1))
        assert g.rmse.is_monotonic_increasing
        assert g.best.sum() == 1 and bool(g.iloc[0].best)


def test_gaussian_check_values(spark):
    from pyspark.sql import functions as F

    from voltide.functions.normal import gaussian_crps, gaussian_nll
    r = spark.range(1).select(gaussian_nll(F.lit(0.3), F.lit(0.3), F.lit(1.0)).alias("nll"),
                              gaussian_crps(F.lit(0.3), F.lit(0.3), F.lit(1.0)).alias("crps")).first()
    assert round(r.nll, 6) == 0.918939 and round(r.crps, 6) == 0.233695


def test_prediction_intervals_at_defaults_equal_stored(spark, small):
    got = serving.prediction_intervals(spark, small).toPandas().set_index("prediction_id")
    sp = pd.read_parquet(os.path.join(small, "served_predictions.parquet")).set_index("prediction_id")
    assert np.allclose(got.low, sp.low.round(4), atol=1.01e-4)
    assert np.allclose(got.high, sp.high.round(4), atol=1.01e-4)


def test_inverse_scaling_round_trip(spark, small):
    got = serving.inverse_scaled_predictions(spark, small, 0.04, 0.02).toPandas().set_index("prediction_id")
    sp = pd.read_parquet(os.path.join(small, "served_predictions.parquet")).set_index("prediction_id")
    assert np.allclose(got.mu, sp.volatility, atol=1e-12)
    # stored bounds are rounded to 6 decimals, so symmetry holds to that rounding
    assert np.allclose(got.low, sp.low, atol=2e-6) and np.allclose(got.high, sp.high, atol=2e-6)


def test_realised_days_cover_gaps_but_not_the_time_before_a_series(spark):
    rows = [("v", "A", dt.date(2025, 1, 1), None), ("v", "A", dt.date(2025, 1, 4), 0.1), ("v", "A", dt.date(2025, 1, 5), 0.2)]
    vol = spark.createDataFrame(rows, "venue string, symbol string, date date, volatility double")
    got = {r.day.day: (r.same_day, r.next_row) for r in serving.realised_by_day(vol).collect()}
    assert got == {1: (None, 0.1), 2: (None, 0.1), 3: (None, 0.1), 4: (0.1, 0.2), 5: (0.2, None)}
