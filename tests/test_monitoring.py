"""Backtest, drift and rescaled search interest against plain versions on made-up and small tables."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from voltide.operators.drift import two_sample_distance
from voltide.plans import monitoring, serving, training
from voltide.sources.feeds import rescaled_trend


def test_distance_equals_a_comparison_at_every_value(spark):
    rng = np.random.default_rng(4)
    values = pd.DataFrame({"k": rng.choice(list("abcd"), 3000), "value": np.round(rng.normal(size=3000), 1), "recent": rng.random(3000) < 0.3})
    values.loc[values["k"] == "c", "recent"] = True
    values.loc[values["k"] == "d", "value"] = 7.0
    odd = pd.DataFrame({"k": ["a", "a"], "value": [float("nan"), None], "recent": [True, False]})
    found = two_sample_distance(spark.createDataFrame(pd.concat([values, odd])).repartition(7), ["k"]).toPandas().set_index("k")
    for k, group in values.groupby("k"):
        old, new = group.loc[~group["recent"], "value"].to_numpy(), group.loc[group["recent"], "value"].to_numpy()
        assert (found.loc[k, "n_before"], found.loc[k, "n_recent"]) == (len(old), len(new))
        if len(old):
            expected = max(abs((old <= x).mean() - (new <= x).mean()) for x in group["value"])
            assert found.loc[k, "distance"] == pytest.approx(expected) and found.loc[k, "mean_before"] == pytest.approx(old.mean())
        else:
            assert pd.isna(found.loc[k, "distance"]) and pd.isna(found.loc[k, "mean_before"])
    assert found.loc["d", "distance"] == 0


def test_drift_has_every_measure_of_every_series(spark, small):
    found = monitoring.drift_inspection(spark, small).toPandas()
    table = training.training_table(spark, small).toPandas()
    assert len(found) == 12 * len(table.groupby(["venue", "symbol"])) and found["distance"].dropna().between(0, 1).all()
    (venue, symbol), rows = next(iter(table.groupby(["venue", "symbol"])))
    recent = rows["date"] > rows["date"].max() - dt.timedelta(days=180)
    mine = found[(found["venue"] == venue) & (found["symbol"] == symbol)].set_index("measure")
    expected = max(abs((rows["volume"][~recent] <= x).mean() - (rows["volume"][recent] <= x).mean()) for x in rows["volume"])
    assert mine.loc["volume", "distance"] == pytest.approx(expected) and mine.loc["volume", "n_recent"] == recent.sum()
    assert found[found["measure"] == "nowcast_error"][["n_before", "n_recent"]].sum().sum() == (
        serving.served_residuals(spark, small).where("kind = 'nowcast'").join(
            spark.createDataFrame(table[["venue", "symbol"]].drop_duplicates()), ["venue", "symbol"]).count())


def test_backtest_equals_refits_on_all_earlier_rows(spark, small):
    found = monitoring.walk_forward_backtest(spark, small).toPandas()
    inputs = monitoring.BACKTEST_INPUTS
    table = training.training_table(spark, small).select("venue", "symbol", "date", "volatility", *[F.expr(c).alias(n) for n, c in inputs.items()]).toPandas()
    table = table.sort_values(["venue", "symbol", "date"])
    later = table.groupby(["venue", "symbol"])[["date", "volatility"]].shift(-1)
    tables = {"nowcast": (table.assign(y=table["volatility"], at=table["date"]), list(inputs)),
              "forecast": (table.assign(y=later["volatility"], at=later["date"]).dropna(subset=["at"]), [*inputs, "volatility"])}
    for kind, (rows, names) in tables.items():
        mine = found[found["kind"] == kind].sort_values("cut")
        assert mine["n"].sum() == (rows["at"] > dt.date(2025, 4, 28)).sum()
        for r in mine.itertuples():
            end = dt.date(r.cut.year + r.cut.month // 12, r.cut.month % 12 + 1, 28)
            train, month = rows[rows["at"] <= r.cut], rows[(rows["at"] > r.cut) & (rows["at"] <= end)]
            design = np.column_stack([np.ones(len(train)), train[names].to_numpy(float)])
            w = np.linalg.lstsq(design, train["y"].to_numpy(float), rcond=None)[0]
            error = month["y"] - np.column_stack([np.ones(len(month)), month[names].to_numpy(float)]) @ w
            assert (r.train_rows, r.n) == (len(train), len(month))
            assert r.rmse == pytest.approx(np.sqrt((error ** 2).mean()), rel=1e-5)
            assert r.baseline_rmse == pytest.approx(np.sqrt(((month["y"] - train["y"].mean()) ** 2).mean()), rel=1e-6)
        pooled = [np.sqrt((mine[c] ** 2 * mine["n"]).sum() / mine["n"].sum()) for c in ("rmse", "baseline_rmse")]
        assert pooled[0] < pooled[1]


def test_cuts_follow_the_calendar(spark):
    days = [dt.date(2025, 4, 1), dt.date(2025, 4, 28), dt.date(2025, 4, 29), dt.date(2025, 5, 28), dt.date(2026, 1, 29)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    start = dt.date(2025, 4, 28)
    assert [r[0] for r in df.select(monitoring.first_cut_from(F.col("d"), start)).collect()] == [0, 0, 1, 1, 10]
    assert [monitoring.cut_date(k, start) for k in (0, 9)] == [dt.date(2025, 4, 28), dt.date(2026, 1, 28)]
    assert monitoring.cut_date(0, dt.date(2025, 12, 30)) == dt.date(2026, 1, 28)


def test_shards_are_rescaled_along_their_chain(spark):
    """Made-up export files: a chain of three, a gap, and a shard that shares only a zero."""
    files = {
        "a/2020_1.csv": ["title", "", "Day,a", "2020-06-29,40", "2020-06-30,60", "2020-06-30,99"],
        "a/2020_2.csv": ["2020-06-29,20", "2020-06-30,30", "2020-07-01,50", "2020-12-31,25"],
        "a/2021_1.csv": ["2020-12-31,100\r", "2021-01-01,10"],
        "a/2021_2.csv": ["title only"],
        "a/2022_1.csv": ["2022-01-01,70", "2022-07-01,<1"],
        "a/2022_2.csv": ["2022-07-01,5", "2022-07-02,8"],
    }
    lines = spark.createDataFrame([(name, k, line) for name, body in files.items() for k, line in enumerate(body)],
                                  "file_name string, line_no int, line string")
    found = {str(r.date): (round(r.interest, 9), r.shard[2:8], r.anchor[2:8]) for r in rescaled_trend(lines).collect()}
    assert found == {
        "2020-06-29": (40, "2020_1", "2020_1"), "2020-06-30": (60, "2020_1", "2020_1"), "2020-07-01": (100, "2020_2", "2020_1"),
        "2020-12-31": (50, "2020_2", "2020_1"), "2021-01-01": (5, "2021_1", "2020_1"), "2022-01-01": (70, "2022_1", "2022_1"),
        "2022-07-01": (0, "2022_1", "2022_1"), "2022-07-02": (8, "2022_2", "2022_2")}
