"""Statistics and models against numpy, and the laws fitted models must obey."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from voltide.operators import models as M
from voltide.operators.features import FEATURES, TARGET
from voltide.operators.stats import exact_quantiles, unpivot_values
from voltide.plans import models, panel, training


@pytest.fixture(scope="module")
def feats(spark, small):
    return training.training_table(spark, small).toPandas()


def test_exact_quantiles_match_numpy_with_ties_and_groups(spark):
    rng = np.random.default_rng(5)
    g = rng.integers(0, 4, 5000)
    v = np.round(rng.normal(0, 1, 5000), 1)  # many ties
    df = spark.createDataFrame(pd.DataFrame({"column_name": g.astype(str), "value": v})).repartition(7)
    probs = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(df, ["column_name"], probs).toPandas()
    for r in got.itertuples():
        want = np.quantile(v[g == int(r.column_name)], r.p)
        assert abs(r.q - want) < 1e-12


@pytest.fixture(scope="module")
def scaled_train(spark, small):
    data, _ = models.scaled_table(spark, small)
    return data.where(F.col("split") == "train").toPandas()


def test_ols_matches_lstsq(spark, small, scaled_train):
    got = models.linear_least_squares(spark, small).toPandas().set_index("term").coef
    X = np.column_stack([np.ones(len(scaled_train)), scaled_train[list(FEATURES)].to_numpy(float)])
    beta, *_ = np.linalg.lstsq(X, scaled_train[TARGET].to_numpy(float), rcond=None)
    assert np.allclose(got.to_numpy(), beta, rtol=1e-7, atol=1e-9)


def test_lasso_path_satisfies_optimality(spark, small, scaled_train):
    path = models.lasso_path(spark, small).toPandas()
    X = scaled_train[list(FEATURES)].to_numpy(float)
    y = scaled_train[TARGET].to_numpy(float)
    n = len(y)
    for alpha, g in path.groupby("alpha"):
        g = g.set_index("term").coef
        b, w = g["intercept"], g[list(FEATURES)].to_numpy()
        r = y - b - X @ w
        grad = X.T @ r / n
        assert abs(r.mean()) < 1e-9
        for j in range(len(w)):
            if abs(w[j]) > 1e-12:
                assert abs(grad[j] - alpha * np.sign(w[j])) < 1e-7
            else:
                assert abs(grad[j]) <= alpha + 1e-7
    assert path.groupby("alpha").best.first().sum() == 1


def test_huber_is_a_minimum(spark, small, scaled_train):
    got = models.huber_regression(spark, small).toPandas().set_index("term").coef
    X = scaled_train[list(FEATURES)].to_numpy(float)
    y = scaled_train[TARGET].to_numpy(float)

    def objective(b, w, s, eps=1.35, alpha=1e-4):
        z = (y - b - X @ w) / s
        h = np.where(np.abs(z) <= eps, z * z, 2 * eps * np.abs(z) - eps * eps)
        return np.sum(s + h * s) + alpha * w @ w

    b, s, w = got["intercept"], got["scale"], got[list(FEATURES)].to_numpy()
    best = objective(b, w, s)
    rng = np.random.default_rng(0)
    for _ in range(200):
        d = rng.normal(0, 1e-3, len(w) + 2)
        assert objective(b + d[0], w + d[2:], max(s + d[1], 1e-9)) >= best * (1 - 1e-6)


def test_kmeans_laws(spark, small):
    regimes, assigned = models.panel_regimes(spark, small)
    pdf = assigned.toPandas()
    z = pdf[[f"z_{c}" for c in regimes.columns]].to_numpy()
    cents = np.array(regimes.centroids)
    d = np.linalg.norm(z[:, None, :] - cents[None, :, :], axis=2)
    assert (d[np.arange(len(z)), pdf.cluster] <= d.min(axis=1) + 1e-9).all()
    for k in sorted(pdf.cluster.unique()):
        assert np.allclose(z[pdf.cluster == k].mean(axis=0), cents[k], atol=1e-9)
    assert list(cents[:, 0]) == sorted(cents[:, 0])
    prof = models.regime_profile(spark, small).toPandas()
    assert prof.rows.sum() == len(pdf)


def test_pca_matches_numpy(spark, small):
    comp = models.pca_components(spark, small).toPandas()
    tr = training.train_rows(spark, small).toPandas()[list(FEATURES)].to_numpy(float)
    sd = tr.std(axis=0)
    z = (tr - tr.mean(axis=0)) / np.where(sd == 0, 1, sd)
    vals = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False)))[::-1]
    got = comp.groupby("component").variance_ratio.first().sort_index().to_numpy()
    assert np.allclose(got, vals / vals.sum(), atol=1e-10)
    kept = comp.groupby("component").kept.first()
    cum = comp.groupby("component").cumulative.first()
    first = cum[cum >= 0.8 - 1e-12].index.min()
    assert list(kept[kept].index) == list(range(1, first + 1))
    top = models.top_loadings(spark, small).toPandas()
    assert (top.groupby("component")["rank"].max() <= 3).all()


def test_unpivot_drops_nulls_and_nan(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), 2.0)], "a double, b double")
    assert unpivot_values(df, ["a", "b"]).count() == 2


def test_linear_moments_solve(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(500, 3))
    y = 0.5 + X @ np.array([1.0, -2.0, 0.25]) + rng.normal(0, 0.01, 500)
    df = spark.createDataFrame(pd.DataFrame({"a": X[:, 0], "b": X[:, 1], "c": X[:, 2], "y": y}))
    b, w = M.ols(M.moments(df, ["a", "b", "c"], "y")[None])
    assert abs(b - 0.5) < 0.01 and np.allclose(w, [1.0, -2.0, 0.25], atol=0.01)


def test_serving_and_training_feature_columns(spark, small):
    s = panel.serving_features(spark, small)
    assert s.where(F.col("log_return").isNull() | F.col("trend").isNull()).count() == 0


def test_exact_quantiles_with_a_value_that_most_rows_share(spark):
    values = [7.0] * 5000 + [float(k) for k in range(40)] + [-0.5, 1e9]
    df = spark.createDataFrame([("x", v) for v in values] + [("y", 3.0)], "column_name string, value double").repartition(6)
    probs = [0.0, 0.001, 0.004, 0.25, 0.5, 0.996, 0.999, 1.0]
    got = {(r.column_name, r.p): r.q for r in exact_quantiles(df, ["column_name"], probs).collect()}
    assert len(got) == 2 * len(probs)
    for p in probs:
        assert np.isclose(got["x", p], np.quantile(values, p), rtol=1e-12)
        assert got["y", p] == 3.0
