"""Constant columns, extreme magnitudes, unreadable numbers, replays and sparse panels."""

import datetime as dt
import os

import numpy as np
import pytest

from voltide.operators.evaluation import direction_metrics
from voltide.operators.stats import kernel_density, variance_inflation
from voltide.plans.models import latest_feature_rows
from voltide.sources.feeds import parse_sentiment, trend_points
from voltide.streaming.tick_candles import TickCandleStream


def test_constant_groups_have_no_correlation(spark):
    rows = [("flat", 1, 2.0, 5.0), ("flat", 2, 3.0, 5.0), ("live", 1, 1.0, 2.0), ("live", 2, 2.0, 4.0), ("live", 3, 3.0, 6.0)]
    df = spark.createDataFrame(rows, "g string, t int, actual double, predicted double")
    found = {r.g: r["corr"] for r in direction_metrics(df, ["g"], ["g"], "t").collect()}
    assert found["flat"] is None and found["live"] == pytest.approx(1.0)


def test_constant_split_has_null_density(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 0.0), ("b", 2.0)], "g string, v double")
    found = kernel_density(df, "g", "v", points=5).collect()
    assert all(r.density is None for r in found if r.g == "a")
    assert all(r.density > 0 for r in found if r.g == "b")


def test_variance_inflation_over_ten_orders_of_magnitude(spark):
    x = np.random.default_rng(3).normal(size=(60, 3)) + [1, 0, 0]
    x[:, 1] += x[:, 0]
    df = spark.createDataFrame((x * [1e8, 1.0, 1e-3]).tolist(), "a double, b double, c double")
    g = x.T @ x
    expected = np.diag(g) * np.diag(np.linalg.inv(g))
    assert [v for _, v in variance_inflation(df, ["a", "b", "c"])] == pytest.approx(expected.tolist(), rel=1e-6)
    same = df.selectExpr("a", "2 * a as b")
    assert variance_inflation(same, ["a", "b"]) == [("a", None), ("b", None)]


def test_overlong_numbers_are_quarantined(spark):
    at = dt.datetime(2025, 1, 2)
    feed = spark.createDataFrame(
        [(1, "i", "50", "Fear", "1735689600", at), (2, "i", "50", "Fear", "9" * 23, at), (3, "i", "50", "Fear", "9" * 17, at)],
        "reading_id long, index_name string, value string, value_classification string, timestamp string, fetched_at timestamp_ntz")
    good, bad = parse_sentiment(feed)
    assert [r.date for r in good.collect()] == [dt.date(2025, 1, 1)]
    assert {(r.reading_id, r.reason) for r in bad.collect()} == {(2, "bad_timestamp"), (3, "bad_timestamp")}
    lines = spark.createDataFrame([("k/2025_1.csv", 3, "2025-01-01," + "9" * 30), ("k/2025_1.csv", 4, "2025-01-02,7")],
                                  "file_name string, line_no int, line string")
    assert [r.interest for r in trend_points(lines).collect()] == [7]


def test_replayed_batch_without_marker_counts_once(spark, tmp_path):
    stream = TickCandleStream(spark, source=str(tmp_path / "in"), store=str(tmp_path / "store"),
                              checkpoint=str(tmp_path / "checkpoint"), lateness_seconds=60)
    path = str(tmp_path / "store" / "candles" / "b=0")
    stream._write_once(spark.range(5), path)
    os.rename(f"{path}/_SUCCESS", str(tmp_path / "marker"))
    stream._write_once(spark.range(5), path)
    assert spark.read.parquet(path).count() == 5


def test_requests_take_the_latest_earlier_row_and_none_is_lost(spark):
    day = dt.date
    features = spark.createDataFrame([("v", "A", day(2025, 1, 1), 1.0), ("v", "A", day(2025, 1, 5), 5.0)],
                                     "venue string, symbol string, date date, close double")
    asked = [(1, "A", day(2025, 1, 1)), (2, "A", day(2025, 1, 4)), (3, "A", day(2099, 1, 1)), (4, "A", day(1900, 1, 1)), (5, "B", day(2025, 1, 1)),
             (6, "A", day(2025, 1, 4))]
    requests = spark.createDataFrame([(i, "v", s, d) for i, s, d in asked], "request_id int, venue string, symbol string, as_of_date date")
    found = {r.request_id: r.close for r in latest_feature_rows(requests, features, ("close",)).collect()}
    assert found == {1: 1.0, 2: 1.0, 3: 5.0, 4: None, 5: None, 6: 1.0}
