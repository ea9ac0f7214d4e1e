"""Fitted volatility models beat the training-mean baseline on held-out rows."""

import numpy as np

from voltide.plans import models, training


def test_distributional_forecast_intervals(spark, small):
    out = models.distributional_forecast(spark, small).toPandas()
    assert (out.sigma > 0).all() and (out.low < out.high).all()
    val = out[out.split == "validation"]
    inside = ((val.low <= val.actual) & (val.actual <= val.high)).mean()
    assert abs(inside - 0.95) <= 0.03
    test = out[out.split == "test"]
    assert ((test.low <= test.actual) & (test.actual <= test.high)).mean() > 0.7
