"""Silhouettes, ridge search, trials and risk limits against plain versions."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from voltide.operators import models as M
from voltide.operators.natural_boosting import boost_normal
from voltide.plans import monitoring, training, trials


def test_ridge_search_equals_fits_on_the_rows():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 3))
    y = x @ [0.5, 0.0, -1.0] + rng.normal(size=300)

    def sums(a, b):
        return M.Moments(len(b), a.sum(0), b.sum(), (b * b).sum(), a.T @ a, a.T @ b)

    intercept, w = M.ridge_search([sums(x[i:i + 100], y[i:i + 100]) for i in (0, 100, 200)], (0.01, 1e6))
    z = (x - x.mean(0)) / x.std(0)
    expected = np.linalg.solve(z.T @ z / 300 + 0.01 * np.eye(3), z.T @ (y - y.mean()) / 300) / x.std(0)
    assert np.allclose(w, expected) and intercept == pytest.approx(y.mean() - x.mean(0) @ expected)
    assert np.allclose(sums(x, y).only([2, 0]).xy, (x.T @ y)[[2, 0]])


def test_boosting_learns_where_values_spread_more(spark):
    from pyspark.ml.functions import array_to_vector
    rng = np.random.default_rng(5)
    x = rng.random(1500)
    label = 3 * (x > 0.5) + rng.normal(size=1500) * np.where(x > 0.5, 1.0, 0.1)
    rows = spark.createDataFrame(pd.DataFrame({"x": x, "label": label, "part": rng.choice(["learn", "learn", "watch", "other"], 1500)}))
    boosted, losses = boost_normal(rows.withColumn("features", array_to_vector(F.array("x"))).coalesce(1), max_rounds=12)
    found = {r.high: r for r in boosted.where("part = 'other'").groupBy((F.col("x") > 0.5).alias("high")).agg(
        F.avg("mu").alias("mu"), F.avg("log_sigma").alias("s")).collect()}
    assert found[True].mu == pytest.approx(3, abs=0.3) and found[False].mu == pytest.approx(0, abs=0.3)
    assert found[True].s - found[False].s > 1 and losses[-1] < losses[0]
    boosted.unpersist()


def test_trials_use_the_same_rows_and_never_test_rows(spark, small):
    found = trials.feature_enrichment_trial(spark, small).toPandas().set_index("feature_set")
    assert found.features.to_dict() == {"base": 9, "regime": 17, "context": 15, "all": 23}
    assert found.gain_pct["base"] == 0 and found.n.nunique() == found.train_rows.nunique() == found.baseline_rmse.nunique() == 1
    assert found.rmse["base"] < found.baseline_rmse["base"]
    targets = trials.volatility_target_comparison(spark, small).toPandas().set_index("target")
    assert targets.n.nunique() == targets.train_rows.nunique() == 1
    assert list(targets["rank"]) == list(targets.r2.rank(ascending=False, method="min"))


def test_skew_compares_each_series_and_day_once(spark, small):
    found = monitoring.training_serving_skew(spark, small).toPandas().set_index("feature")
    from voltide.plans import market
    from voltide.sources import feeds
    from voltide.sources.tables import read_table
    served = market.request_feature_rows(spark, small).toPandas().merge(
        feeds.iso_requests(read_table(spark, small, "score_requests")).select("request_id", "venue", "symbol").toPandas(), on="request_id")
    served = served.rename(columns={"as_of_date": "date"}).drop_duplicates(["venue", "symbol", "date"])
    pairs = training.training_table(spark, small).toPandas().merge(served, on=["venue", "symbol", "date"], suffixes=("", "_served"))
    assert (found.n == len(pairs)).all() and len(found) == 9
    for c in ("close", "log_return", "fg_index"):
        gap = (pairs[f"{c}_served"].astype(float) - pairs[c].astype(float)).abs().mean()
        assert found.gap[c] == pytest.approx(gap) and found["skew"][c] == pytest.approx(gap / pairs[c].astype(float).std(ddof=0))


def test_likelihood_ratio_of_breaches(spark):
    rows = spark.createDataFrame([(5, 250, 0.01), (0, 100, 0.05), (100, 100, 0.05)], "hits long, n long, rate double")
    found = [r[0] for r in rows.select(monitoring.likelihood_ratio(F.col("hits"), F.col("n"), F.col("rate"))).collect()]
    assert found == [1.95681, round(-200 * math.log(0.95), 6), round(-200 * math.log(0.05), 6)]
