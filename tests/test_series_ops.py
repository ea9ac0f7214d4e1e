"""Windowed series operators against pandas and the documented small cases."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from voltide.operators import align, splits
from voltide.operators.features import training_features
from voltide.operators.volatility import ewma_std
from voltide.plans import panel, training

D0 = dt.date(2021, 1, 1)


def _series(spark, values, symbol="s", start=D0):
    rows = [("v", symbol, start + dt.timedelta(days=i), None if x is None else float(x)) for i, x in enumerate(values)]
    return spark.createDataFrame(rows, "venue string, symbol string, date date, x double")


def test_ewma_matches_documented_example(spark):
    got = [r.volatility for r in ewma_std(_series(spark, [0.01, -0.02, 0.03, 0, -0.01, 0.02]), "x")
           .orderBy("date").collect()]
    want = [None, 0.021213203436, 0.027386127875, 0.020720816266, 0.018202590626, 0.018134155423]
    assert got[0] is None
    assert np.allclose(got[1:], want[1:], rtol=1e-10)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_ewma_matches_pandas_with_nulls_and_long_gaps(spark, seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 0.02, 400)
    mask = rng.random(400) < 0.15
    x[mask] = np.nan
    x[150:330] = np.nan  # a null run longer than the weight horizon
    vals = [None if np.isnan(v) else float(v) for v in x]
    got = ewma_std(_series(spark, vals), "x").orderBy("date").toPandas()["volatility"].to_numpy(dtype=float)
    want = pd.Series(x).ewm(span=5).std().to_numpy()
    assert np.allclose(np.nan_to_num(got, nan=-1), np.nan_to_num(want, nan=-1), rtol=1e-9, atol=1e-15)


def test_ewma_one_row_and_series_independence(spark):
    a = _series(spark, [0.01], "a")
    b = _series(spark, [0.02, 0.03, -0.01], "b")
    out = {(r.symbol, r.date): r.volatility for r in ewma_std(a.unionByName(b), "x").collect()}
    assert out[("a", D0)] is None
    alone = {(r.symbol, r.date): r.volatility for r in ewma_std(b, "x").collect()}
    assert all(out[k] == alone[k] for k in alone)


def test_fill_gaps_example(spark):
    # days 1-5 with values on day 2 (5) and day 4 (7)
    rows = [("v", "s", dt.date(2021, 1, 2), 5.0), ("v", "s", dt.date(2021, 1, 4), 7.0)]
    df = spark.createDataFrame(rows, "venue string, symbol string, date date, c double")
    out = align.fill_gaps(df, ["c"], start="2021-01-01", end="2021-01-05").orderBy("date").collect()
    assert [r.c for r in out] == [None, 5.0, 5.0, 7.0, 7.0]
    assert [r.filled for r in out] == [True, False, True, False, True]


def test_combine_first_keeps_stored_values(spark):
    base = spark.createDataFrame([("v", "s", D0, 1.0, None)], "venue string, symbol string, date date, a double, b double")
    upd = spark.createDataFrame([("v", "s", D0, 9.0, 2.0)], "venue string, symbol string, date date, a double, b double")
    r = align.combine_first(base, upd, ["venue", "symbol", "date"], ["a", "b"]).first()
    assert (r.a, r.b) == (1.0, 2.0)


def test_time_series_folds_example(spark):
    df = spark.createDataFrame([("v", "s", D0 + dt.timedelta(days=i)) for i in range(11)],
                               "venue string, symbol string, date date")
    folds = splits.time_series_folds(df, 4).toPandas()
    idx = {D0 + dt.timedelta(days=i): i for i in range(11)}
    folds["i"] = folds["date"].map(idx)
    for fold, (lo, hi) in enumerate([(3, 4), (5, 6), (7, 8), (9, 10)]):
        f = folds[folds.fold == fold]
        assert sorted(f[f.role == "test"].i) == list(range(lo, hi + 1))
        assert sorted(f[f.role == "train"].i) == list(range(0, lo))


def test_chrono_split_counts(spark):
    df = spark.createDataFrame([("v", "s", D0 + dt.timedelta(days=i)) for i in range(2638)],
                               "venue string, symbol string, date date")
    counts = {r.split: r["count"] for r in splits.chrono_split(df).groupBy("split").count().collect()}
    assert counts == {"train": 1582, "validation": 527, "test": 529}


def _pandas_training_features(root):
    p = pd.read_parquet(os.path.join(root, "panel_history.parquet")).drop_duplicates()
    p = p.sort_values(["venue", "symbol", "date"])
    out = []
    for _, g in p.groupby(["venue", "symbol"]):
        g = g.copy()
        prev = g.close.shift()
        g["log_return"] = np.where((g.close > 0) & (prev > 0), np.log(g.close / prev), np.nan)
        g["hl_spread"] = g.high - g.low
        g["momentum_3"] = g.close - g.close.shift(3)
        g["vol_change"] = g.volume - g.volume.shift()
        g["rolling_std_5"] = g.log_return.rolling(5).std()
        g = g.dropna(subset=["close", "volume", "fg_index", "trend", "log_return", "hl_spread", "momentum_3",
                             "vol_change", "rolling_std_5"])
        g["volatility"] = g.log_return.ewm(span=5).std()
        out.append(g.dropna(subset=["volatility"]))
    return pd.concat(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_training_features_match_pandas(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = panel.training_features(spark, root).toPandas().sort_values(["venue", "symbol", "date"])
    want = _pandas_training_features(root)
    assert len(got) == len(want)
    for c in ["log_return", "momentum_3", "vol_change", "rolling_std_5", "volatility"]:
        assert np.allclose(got[c].to_numpy(float), want[c].to_numpy(float), rtol=1e-9), c


def test_results_ignore_partitioning(spark, small):
    a = panel.ewma_volatility(spark, small).orderBy("venue", "symbol", "date").collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = panel.ewma_volatility(spark, small).orderBy("venue", "symbol", "date").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_future_rows_leave_past_features_alone(spark, small):
    full = panel.training_features(spark, small)
    cut = full.agg(F.max("date")).first()[0] - dt.timedelta(days=200)
    from voltide.operators.series import distinct_rows
    from voltide.sources.tables import read_table
    past = training_features(distinct_rows(read_table(spark, small, "panel_history").where(F.col("date") <= cut)))
    a = {(r.venue, r.symbol, r.date): r.volatility for r in full.where(F.col("date") <= cut).collect()}
    b = {(r.venue, r.symbol, r.date): r.volatility for r in past.collect()}
    assert a == b


def test_sequence_windows_exclude_current_row(spark, small):
    w = training.sequence_windows(spark, small, window=3).orderBy("date").first()
    feats = training.training_table(spark, small).orderBy("date").limit(4).collect()
    assert len(w.x) == 3 and w.y == feats[3].volatility
    assert w.x[0][0] == feats[0].close and w.x[2][0] == feats[2].close


def test_mask_cells_law(spark, small):
    from voltide.plans.training import mask_sequence_cells, sequence_windows
    plain = {(r.venue, r.symbol, r.date): r.x for r in sequence_windows(spark, small).limit(50).collect()}
    masked = mask_sequence_cells(spark, small, ratio=0.2, seed=7).collect()
    again = {(r.venue, r.symbol, r.date): r.masked for r in mask_sequence_cells(spark, small, ratio=0.2, seed=7).collect()}
    for r in masked:
        key = (r.venue, r.symbol, r.date)
        cells = len(r.x) * len(r.x[0])
        assert len(r.masked) == int(0.2 * cells) == len(set(r.masked))
        assert list(r.masked) == sorted(r.masked)
        assert again[key] == r.masked
        if key in plain:
            flat_old = [v for row in plain[key] for v in row]
            flat_new = [v for row in r.x for v in row]
            for i, (o, n) in enumerate(zip(flat_old, flat_new)):
                assert n == (0.0 if i in set(r.masked) else o)


def test_noise_levels(spark, small):
    out = training.noise_augmentation(spark, small, levels=(0.0, 0.05), seed=3).toPandas()
    base = out[out.level == 0.0].set_index(["venue", "symbol", "date"]).sort_index()
    noisy = out[out.level == 0.05].set_index(["venue", "symbol", "date"]).sort_index()
    train = training.train_rows(spark, small).toPandas().set_index(["venue", "symbol", "date"]).sort_index()
    assert np.allclose(base.close.to_numpy(), train.close.to_numpy())
    diff = (noisy.log_return - base.log_return).to_numpy()
    assert abs(diff.mean()) < 0.01 and abs(diff.std() - 0.05) < 0.01
