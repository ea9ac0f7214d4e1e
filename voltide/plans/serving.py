"""Jobs that score served volatility predictions against realised volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.functions.normal import Z95, two_sided_z
from voltide.operators import evaluation as ev
from voltide.operators.series import SERIES_KEYS, order_key, pick_by, series_window
from voltide.plans.panel import load_panel, panel_volatility
from voltide.sources import feeds
from voltide.sources.tables import read_table

GROUP = ("kind", "model_version")


def first_served(served: DataFrame) -> DataFrame:
    """One served row per request and kind: the earliest served."""
    earliest = order_key(F.col("served_at"), F.col("prediction_id"))
    cols = [c for c in served.columns if c not in ("request_id", "kind")]
    return pick_by(served, ["request_id", "kind"], cols, earliest, largest=False).select(*served.columns)


def realised_by_day(vol: DataFrame) -> DataFrame:
    """``(venue, symbol, day, same_day, next_row)``: per calendar day of a
    series, the volatility of that day's row and that of the first row after it.

    A row covers its own day and the days without a row that follow it.  Days
    before a series' first row are not listed: they would be judged on that
    row, which has no volatility yet.
    """
    after = series_window()
    spans = vol.select(*SERIES_KEYS, "date", "volatility", F.lead("date").over(after).alias("next_date"),
                       F.lead("volatility").over(after).alias("next_row"))
    last = F.greatest("date", F.date_sub("next_date", 1))
    return spans.select(*SERIES_KEYS, "date", "volatility", "next_row",
                        F.explode(F.sequence("date", last, F.expr("INTERVAL 1 DAY"))).alias("day")).select(
        *SERIES_KEYS, "day", F.when(F.col("day") == F.col("date"), F.col("volatility")).alias("same_day"), "next_row")


def served_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Served predictions with their realised volatility: a nowcast is judged
    on its day's row, a forecast on the next stored row.

    Columns: ``prediction_id, request_id, venue, symbol, kind,
    model_version, as_of_date, served_at, predicted, low, high, actual``.
    Rows without a realised value are left out.
    """
    served = first_served(read_table(spark, root, "served_predictions"))
    reqs = feeds.iso_requests(read_table(spark, root, "score_requests"))
    realised = realised_by_day(panel_volatility(load_panel(spark, root)))
    pairs = served.join(reqs, "request_id").join(
        realised, [reqs["venue"] == realised["venue"], reqs["symbol"] == realised["symbol"],
                   reqs["as_of_date"] == realised["day"]])
    actual = F.when(F.col("kind") == "nowcast", F.col("same_day")).when(F.col("kind") == "forecast", F.col("next_row"))
    return pairs.where(actual.isNotNull()).select(
        "prediction_id", "request_id", reqs["venue"], reqs["symbol"], "kind", "model_version",
        "as_of_date", "served_at", F.col("volatility").alias("predicted"), "low", "high", actual.alias("actual"))


def served_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """RMSE, MAE and R² of served predictions per kind and model version."""
    return ev.regression_metrics(served_pairs(spark, root), GROUP).select(*GROUP, "n", "rmse", "mae", "r2")


def served_interval_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of realised values inside the served 95% intervals."""
    return ev.interval_coverage(served_pairs(spark, root), GROUP).select(
        *GROUP, "n", "coverage", "mean_width", "below", "above")


def _with_normal(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("mu", F.col("predicted")).withColumn(
        "sigma", ev.sigma_from_interval(F.col("low"), F.col("high")))


def served_gaussian_scores(spark: SparkSession, root: str) -> DataFrame:
    """Mean NLL and CRPS of the served normal predictive distributions."""
    return ev.gaussian_scores(_with_normal(served_pairs(spark, root)), GROUP).select(*GROUP, "n", "nll", "crps")


def interval_scale_calibration(spark: SparkSession, root: str, target: float = 0.95) -> DataFrame:
    """Widening factor of the served intervals closest to ``target`` coverage."""
    return ev.calibrate_scale(_with_normal(served_pairs(spark, root)), GROUP, target=target).select(
        *GROUP, "factor", "coverage_before", "coverage_after")


def served_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Actual minus predicted for every kept served prediction."""
    p = served_pairs(spark, root)
    return p.select("prediction_id", "venue", "symbol", "kind", "model_version", "as_of_date", "actual",
                    "predicted", (F.col("actual") - F.col("predicted")).alias("residual"))


def daily_residuals(spark: SparkSession, root: str) -> DataFrame:
    """One residual per series, kind and day: the smallest prediction id's."""
    r = served_residuals(spark, root)
    keys = ["venue", "symbol", "kind", "as_of_date"]
    cols = [c for c in r.columns if c not in keys]
    return pick_by(r, keys, cols, F.col("prediction_id"), largest=False).select(*r.columns)


def residual_acf(spark: SparkSession, root: str, max_lag: int = 40) -> DataFrame:
    """Residual autocorrelation at lags 1..40 per series and kind."""
    return ev.residual_acf(daily_residuals(spark, root), ["venue", "symbol", "kind"], "as_of_date",
                           "residual", max_lag).select("venue", "symbol", "kind", "lag", "acf", "band")


def direction_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Correlation and sign agreement of predicted with realised volatility."""
    r = daily_residuals(spark, root)
    return ev.direction_metrics(r, GROUP, ["venue", "symbol", "kind", "model_version"], "as_of_date").select(
        *GROUP, "n", "corr", "level_agree", "change_agree")


def served_model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Model versions of each kind ranked by realised error."""
    m = ev.regression_metrics(served_pairs(spark, root), GROUP)
    return ev.leaderboard(m, ["kind"]).select(*GROUP, "rank", "rmse", "mae", "r2", "best")


def model_version_comparison(spark: SparkSession, root: str, base: str | None = None,
                             other: str | None = None, kind: str = "nowcast") -> DataFrame:
    """Percent change of RMSE, MAE and R² from ``base`` to ``other``.

    Without explicit versions, the oldest and newest served versions of
    ``kind`` are compared.
    """
    pairs = served_pairs(spark, root)
    if base is None or other is None:
        versions = read_table(spark, root, "served_predictions").where(F.col("kind") == kind).agg(
            F.min("model_version"), F.max("model_version")).first()
        base = base or versions[0]
        other = other or versions[1]
    m = ev.regression_metrics(pairs.where(F.col("model_version").isin(base, other)), ["model_version"])
    long = m.select("model_version", F.explode(F.array(
        *[F.struct(F.lit(k).alias("metric"), F.col(k).cast("double").alias("v")) for k in ("rmse", "mae", "r2")]
    )).alias("x")).select("model_version", "x.metric", "x.v")
    wide = long.groupBy("metric").agg(
        F.max(F.when(F.col("model_version") == base, F.col("v"))).alias("base_value"),
        F.max(F.when(F.col("model_version") == other, F.col("v"))).alias("other_value"))
    names = long.sparkSession.createDataFrame([("rmse",), ("mae",), ("r2",)], "metric string")
    full = names.join(wide, "metric", "left")
    return full.select("metric", "base_value", "other_value",
                       ev.percent_change(F.col("base_value"), F.col("other_value")).alias("pct_change"))


def prediction_intervals(spark: SparkSession, root: str, level: float = 0.95, factor: float = 1.0) -> DataFrame:
    """Served intervals recomputed at another level or scale, to 4 decimals."""
    served = read_table(spark, root, "served_predictions")
    z = Z95 if level == 0.95 else two_sided_z(level)
    sigma = ev.sigma_from_interval(F.col("low"), F.col("high"), Z95)
    mu = F.col("volatility")
    half = F.lit(z * factor) * sigma

    def shown(x):
        # Without the noise of the last binary digits, so that ties are ties.
        return F.bround(F.round(x, 10), 4)

    return served.select("prediction_id", "kind", shown(mu).alias("volatility"),
                         shown(mu - half).alias("low"), shown(mu + half).alias("high"))


def inverse_scaled_predictions(spark: SparkSession, root: str, target_mean: float = 0.03,
                               target_scale: float = 0.015) -> DataFrame:
    """Scaled predicted means and deviations mapped back to volatility units.

    The scaled inputs are derived from the served rows with the given target
    scaler; mapping them back must reproduce the served values.
    """
    served = read_table(spark, root, "served_predictions")
    m, s = F.lit(target_mean), F.lit(target_scale)
    scaled = served.select(
        "prediction_id",
        ((F.col("volatility") - m) / s).alias("mu_scaled"),
        ((F.col("high") - F.col("low")) / (F.lit(2 * Z95) * s)).alias("sigma_scaled"))
    return inverse_transform(scaled, target_mean, target_scale)


def inverse_transform(scaled: DataFrame, mean: float, scale: float, z: float = Z95) -> DataFrame:
    """``mu = mu_scaled * scale + mean``, ``sigma = sigma_scaled * scale`` and
    the ``z`` interval around ``mu`` (not clipped at zero)."""
    mu = F.col("mu_scaled") * F.lit(scale) + F.lit(mean)
    sigma = F.col("sigma_scaled") * F.lit(scale)
    out = scaled.select("prediction_id", mu.alias("mu"), sigma.alias("sigma"))
    return out.select("prediction_id", "mu", "sigma", (F.col("mu") - F.lit(z) * F.col("sigma")).alias("low"),
                      (F.col("mu") + F.lit(z) * F.col("sigma")).alias("high"))
