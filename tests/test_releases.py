"""Data sets and models that belong together, on the small landed tables."""

import pytest
from pyspark.sql import functions as F

from voltide.operators.features import FEATURE_TABLE_NUMERIC
from voltide.plans import market, models
from voltide.sources.artifacts import latest_release, publish_release


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_data_set_is_released_whole(spark, small, tmp_path):
    store = str(tmp_path)
    found = market.modelling_dataset_build(spark, small, store=store)
    table = found.toPandas()
    assert len(table) and not table.isna().any().any() and not table.duplicated(["venue", "symbol", "date"]).any()
    for _, series in table.sort_values("date").groupby(["venue", "symbol"]):
        order = series["split"].map({"train": 0, "validation": 1, "test": 2})
        assert order.is_monotonic_increasing and (order == 0).sum() == int(0.6 * len(series))
    parts = latest_release(spark, store, "modelling-dataset")["parts"]
    scaled = spark.read.parquet(parts["scaled"]).where("split = 'train'")
    for mean, deviation in zip(*[scaled.agg(*[f(c) for c in FEATURE_TABLE_NUMERIC]).first() for f in (F.avg, F.stddev_pop)]):
        assert mean == pytest.approx(0, abs=1e-6) and (deviation == pytest.approx(1) or deviation == 0)
    counts = {r.stage: r.rows for r in spark.read.parquet(parts["counts"]).collect()}
    assert counts["merged"] == spark.read.parquet(parts["panel"]).count() >= len(table)
    assert counts["candles"] == market.source_candles(spark, small).count() and counts["sentiment"] and counts["trend"]


def test_a_release_without_its_manifest_is_not_seen(spark, tmp_path):
    store = str(tmp_path)
    assert latest_release(spark, store, "x") is None
    publish_release(spark, store, "x", {"a": "p1"})
    publish_release(spark, store, "x", {"a": "p2"}, note=3)
    assert latest_release(spark, store, "x")["parts"] == {"a": "p2"} and latest_release(spark, store, "x")["note"] == 3


def test_reports_use_regimes_of_their_own_settings(spark, small):
    eight = models.regime_kmeans(spark, small).select("venue", "symbol").count()
    four = models.regime_transition_matrix(spark, small, k=4).toPandas()
    n_series = len(four.groupby(["venue", "symbol"]))
    assert len(four) == 16 * n_series and four["days"].sum() == eight - n_series
    profile = models.regime_profile(spark, small, k=4).toPandas()
    assert len(profile) <= 4 and profile["rows"].sum() == eight


def test_scores_do_not_change_when_regimes_are_fitted_again(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "GBT_GRID", ({"maxDepth": 2, "maxIter": 3},))
    before = rows(models.batch_volatility_scoring(spark, small, store=str(tmp_path)))
    models.regime_kmeans(spark, small, k=3, store=str(tmp_path))
    assert rows(models.batch_volatility_scoring(spark, small, store=str(tmp_path))) == before
    assert {r[4] for r in before} == {"nowcast", "forecast"} and any(r[5] is not None for r in before)
