"""Panel jobs built on the EWMA target, against pandas."""

import os

import numpy as np
import pandas as pd
import pytest

from voltide.plans import models, panel


def _vol(root, as_of=None):
    p = pd.read_parquet(os.path.join(root, "panel_history.parquet")).drop_duplicates()
    if as_of is not None:
        p = p[pd.to_datetime(p.date) <= pd.Timestamp(as_of)]
    p = p.sort_values(["venue", "symbol", "date"])
    out = []
    for _, g in p.groupby(["venue", "symbol"]):
        g = g.copy()
        prev = g.close.shift()
        lr = np.where((g.close > 0) & (prev > 0), np.log(g.close / prev), np.nan)
        g["vol"] = pd.Series(lr, index=g.index).ewm(span=5).std()
        out.append(g)
    return pd.concat(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_peak_volatility(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = panel.peak_volatility(spark, root).toPandas().set_index(["venue", "symbol"])
    v = _vol(root).dropna(subset=["vol"])
    for key, g in v.groupby(["venue", "symbol"]):
        top = g.vol.max()
        assert np.isclose(got.loc[key].peak, top, rtol=1e-12)
        assert str(got.loc[key].date) == str(g[g.vol == top].date.min())


@pytest.mark.parametrize("as_of", [None, "2024-06-30"])
def test_latest_per_series(spark, small, as_of):
    got = panel.latest_per_series(spark, small, as_of).toPandas().set_index(["venue", "symbol"])
    v = _vol(small, as_of)
    for key, g in v.groupby(["venue", "symbol"]):
        last = g.iloc[-1]
        row = got.loc[key]
        assert str(row.date) == str(last.date)
        if np.isnan(last.vol):
            assert row.volatility is None or np.isnan(row.volatility)
        else:
            assert np.isclose(row.volatility, last.vol, rtol=1e-9)
            assert np.isclose(row.variance, last.vol ** 2, rtol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_volatility_term_structure(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    got = panel.volatility_term_structure(spark, root).toPandas().sort_values(["venue", "symbol", "date"])
    want = _vol(root)
    assert len(got) == len(want)
    returns = np.log(want.close.where(want.close > 0)).groupby([want.venue, want.symbol], group_keys=False).diff()
    for span in (5, 10, 21):
        vol = returns.groupby([want.venue, want.symbol], group_keys=False).apply(lambda r: r.ewm(span=span).std())
        assert np.allclose(got[f"vol_{span}"].astype(float), vol, rtol=1e-8, atol=1e-12, equal_nan=True)


def test_regime_transitions_count_every_step_once(spark, small):
    regimes = models.regime_kmeans(spark, small).toPandas().sort_values(["venue", "symbol", "date"])
    got = models.regime_transition_matrix(spark, small).toPandas()
    regimes["next"] = regimes.groupby(["venue", "symbol"]).cluster.shift(-1)
    want = regimes.dropna(subset=["next"]).groupby(["venue", "symbol", "cluster", "next"]).size()
    assert len(got) == 64 * regimes.groupby(["venue", "symbol"]).ngroups
    found = got[got.days > 0].set_index(["venue", "symbol", "from_cluster", "to_cluster"])
    assert found.days.to_dict() == want.to_dict()
    left = got.groupby(["venue", "symbol", "from_cluster"])
    assert np.allclose(left.share.sum(min_count=1).dropna(), 1)
    assert (got.share.isna() == (left.days.transform("sum") == 0)).all()
