"""Jobs that watch models and their inputs: a walk-forward backtest of the
monthly retraining, the drift of features, target and served errors, the gap
between served and trained features, and served forecasts as risk limits."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.operators import models as M
from voltide.operators.drift import two_sample_distance
from voltide.operators.features import FEATURE_TABLE_NUMERIC, FEATURES, TARGET
from voltide.operators.series import SERIES_KEYS, order_key, pick_by, series_window
from voltide.operators.volatility import log_return
from voltide.plans import market, serving, training
from voltide.plans.panel import load_panel
from voltide.session import cached
from voltide.sources import feeds
from voltide.sources.tables import read_table

CUT_DAY = 28


def first_cut_from(day: Column, start: dt.date) -> Column:
    """The number of the first monthly cut on or after ``day``; cut 0 is the first one from ``start`` on."""
    months = (F.year(day) - start.year) * 12 + F.month(day) - start.month
    return F.greatest(months + F.when(F.day(day) > CUT_DAY, 1).otherwise(0) - (1 if start.day > CUT_DAY else 0), F.lit(0))


def cut_date(number: int, start: dt.date) -> dt.date:
    months = start.year * 12 + start.month - 1 + number + (1 if start.day > CUT_DAY else 0)
    return dt.date(months // 12, months % 12 + 1, CUT_DAY)


#: Inputs that mean the same for a coin of any price: deviations and moves relative to the close.
BACKTEST_INPUTS = {
    "deviation": "rolling_std_5",
    "move": "abs(log_return)",
    "spread": "coalesce(try_divide(hl_spread, close), 0)",
    "momentum": "abs(coalesce(try_divide(momentum_3, close), 0))",
    "mood": "fg_index / 100",
}


def walk_forward_backtest(spark: SparkSession, root: str, start: dt.date | str = dt.date(2025, 4, 28)) -> DataFrame:
    """Refit on everything known at each 28th, then predict the targets up to the next one.

    A linear model of each kind is fitted on the inputs' sums and
    cross-products.  These are taken once for each month and added up from
    cut to cut, so no old row is read again and later values cannot reach an
    earlier model; a month's errors follow from its own sums.  ``forecast``
    predicts a series' next volatility and also knows the present one.
    A cut without training rows has no errors to report and gives nulls.
    """
    start = dt.date.fromisoformat(start) if isinstance(start, str) else start
    following = series_window()
    with cached(training.training_table(spark, root).select(*SERIES_KEYS, "date", TARGET, *[
            F.expr(c).alias(name) for name, c in BACKTEST_INPUTS.items()])) as rows:
        nowcast = rows.withColumn("label", F.col(TARGET)).withColumn("target_date", F.col("date"))
        forecast = (rows.withColumn("label", F.lead(TARGET).over(following)).withColumn("target_date", F.lead("date").over(following))
                    .where("target_date is not null"))
        out = []
        for kind, table, inputs in (("nowcast", nowcast, list(BACKTEST_INPUTS)), ("forecast", forecast, [*BACKTEST_INPUTS, TARGET])):
            months = M.moments(table.withColumn("cut", first_cut_from(F.col("target_date"), start)), inputs, "label", group="cut")
            known = months.get(0)
            for number in range(1, max(months, default=0) + 1):
                month = months.get(number)
                if month is not None:
                    errors = (None, None)
                    if known is not None:
                        errors = (month.rmse(*M.least_squares(known)), month.rmse(known.sy / known.n, np.zeros(len(inputs))))
                    out.append((kind, cut_date(number - 1, start), known.n if known else 0, month.n, *errors))
                known = known + month if known and month else known or month
    return spark.createDataFrame(out, "kind string, cut date, train_rows bigint, n bigint, rmse double, baseline_rmse double")


def drift_inspection(spark: SparkSession, root: str, days: int = 180) -> DataFrame:
    """How far each series' features, target and served errors have moved in its last ``days`` days.

    Every series has a row for each measure, even one without values.
    """
    keys = list(SERIES_KEYS)
    with cached(training.training_table(spark, root)) as rows:
        last = rows.groupBy(*keys).agg(F.max("date").alias("last"))
        errors = serving.served_residuals(spark, root).select(
            *keys, F.col("as_of_date").alias("date"), F.concat("kind", F.lit("_error")).alias("measure"), F.col("residual").alias("value"))
        measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in FEATURE_TABLE_NUMERIC])
        values = (rows.select(*keys, "date", F.inline(measures)).unionByName(errors).join(last, keys)
                  .select(*keys, "measure", "value", (F.col("date") > F.date_sub("last", days)).alias("recent")))
        names = [*FEATURE_TABLE_NUMERIC, "nowcast_error", "forecast_error"]
        wanted = last.select(*keys, F.explode(F.array(*map(F.lit, names))).alias("measure"))
        found = wanted.join(two_sample_distance(values, [*keys, "measure"]), [*keys, "measure"], "left")
        return found.select(*keys, "measure", *[F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in ("n_before", "n_recent")],
                            "mean_before", "mean_recent", "distance").checkpoint()


def training_serving_skew(spark: SparkSession, root: str) -> DataFrame:
    """How far the features that requests are scored on lie from the training features of the same series and day.

    Nothing is converted first, and zeros that stand for missing values
    count: differing units and sources are what this is meant to show.
    Several requests for one series and day count once.
    """
    keys = [*SERIES_KEYS, "date"]
    requests = feeds.iso_requests(read_table(spark, root, "score_requests")).select("request_id", *SERIES_KEYS)
    served = (market.request_feature_rows(spark, root).join(requests, "request_id").withColumnRenamed("as_of_date", "date")
              .select(*keys, *[F.col(c).cast("double").alias(f"served_{c}") for c in FEATURES]).dropDuplicates(keys))
    pairs = training.training_table(spark, root).select(*keys, *FEATURES).join(served, keys)
    compared = pairs.agg(F.count(F.lit(1)).alias("n"), *[F.struct(
        F.avg(c).alias("training_mean"), F.avg(f"served_{c}").alias("serving_mean"),
        F.avg(F.abs(F.col(f"served_{c}") - F.col(c))).alias("gap"), F.stddev_pop(c).alias("deviation")).alias(c) for c in FEATURES])
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col("n").alias("n"), F.col(c).alias("x")) for c in FEATURES])
    return compared.select(F.inline(rows)).select("feature", "n", "x.training_mean", "x.serving_mean", "x.gap",
                                                  F.try_divide("x.gap", "x.deviation").alias("skew"))


#: One-sided standard normal quantiles of the levels at which risk limits are tested.
RISK_LEVELS = {0.95: 1.644854, 0.99: 2.326348}
#: 95 % quantile of chi-squared with one degree of freedom.
PLAUSIBLE_RATIO = 3.841459


def value_at_risk_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Do losses exceed the limits that served forecasts imply as rarely as promised?

    A forecast's limit is held against the return of its series' next stored
    row.  ``lr`` is the likelihood ratio of the observed rate of breaches
    against the promised one.
    """
    served = serving.first_served(read_table(spark, root, "served_predictions")).where("kind = 'forecast'")
    returns = serving.realised_by_day(load_panel(spark, root).select(*SERIES_KEYS, "date", log_return().alias("volatility")))
    one = [*SERIES_KEYS, "as_of_date", "model_version"]
    forecasts = pick_by(served.join(feeds.iso_requests(read_table(spark, root, "score_requests")), "request_id"), one, ["volatility"],
                        order_key(F.col("served_at"), F.col("prediction_id")), largest=False)
    held = forecasts.join(returns.select(*SERIES_KEYS, F.col("day").alias("as_of_date"), F.col("next_row").alias("return")),
                          [*SERIES_KEYS, "as_of_date"]).where(F.col("return").isNotNull())
    levels = F.array(*[F.struct(F.lit(level).alias("level"), F.lit(z).alias("z")) for level, z in RISK_LEVELS.items()])
    limits = held.select("model_version", "volatility", "return", F.inline(levels)).withColumn("limit", F.col("z") * F.col("volatility"))
    breach = F.col("return") < -F.col("limit")
    counted = limits.groupBy("model_version", "level").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(breach).alias("breaches"), F.avg("limit").alias("mean_limit"),
        F.avg(F.when(breach, -F.col("return") - F.col("limit"))).alias("mean_excess"))
    rate = F.col("breaches") / F.col("n")
    lr = likelihood_ratio(F.col("breaches"), F.col("n"), 1 - F.col("level"))
    return counted.select("model_version", "level", "n", "breaches", rate.alias("breach_rate"), "mean_limit", "mean_excess",
                          lr.alias("lr"), (lr <= PLAUSIBLE_RATIO).alias("plausible"))


def likelihood_ratio(hits: Column, n: Column, rate: Column) -> Column:
    """Twice the log-likelihood that the observed rate of ``hits`` gains over ``rate``, to six decimals."""
    def term(count: Column, promised: Column) -> Column:
        return F.when(count > 0, count * F.ln(count / n / promised)).otherwise(0.0)

    return F.round(2 * (term(hits, rate) + term(n - hits, 1 - rate)), 6)
