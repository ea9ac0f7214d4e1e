"""Error metrics, interval scores and diagnostics as grouped aggregations.

Every metric is one pass of partial aggregates per group; only the final
small tables are reordered or ranked.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltide.functions.normal import Z95, gaussian_crps, gaussian_nll
from voltide.operators.stats import pearson


def regression_metrics(df: DataFrame, group: Sequence[str], actual: str = "actual",
                       predicted: str = "predicted") -> DataFrame:
    """``n, rmse, mae, r2`` per group; ``r2 = 1 - SSE/SST`` with SST about the
    group's mean actual (NULL when SST is 0)."""
    err = F.col(actual) - F.col(predicted)
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("_mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(actual) * F.count(F.lit(1))).alias("_sst"),
    )
    return agg.select(
        *group, "n", F.sqrt("_mse").alias("rmse"), "mae",
        F.when(F.col("_sst") > 0, F.lit(1.0) - F.col("_sse") / F.col("_sst")).alias("r2"))


def interval_coverage(df: DataFrame, group: Sequence[str], actual: str = "actual",
                      low: str = "low", high: str = "high") -> DataFrame:
    """``n, coverage, mean_width, below, above`` per group (bounds inclusive)."""
    a, lo, hi = F.col(actual), F.col(low), F.col(high)
    return df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(((lo <= a) & (a <= hi)).cast("double")).alias("coverage"),
        F.avg(hi - lo).alias("mean_width"),
        F.avg((a < lo).cast("double")).alias("below"),
        F.avg((a > hi).cast("double")).alias("above"),
    )


def sigma_from_interval(low: Column, high: Column, z: float = Z95) -> Column:
    """Normal scale implied by a symmetric ``z``-interval."""
    return (high - low) / F.lit(2.0 * z)


def gaussian_scores(df: DataFrame, group: Sequence[str], actual: str = "actual", mu: str = "mu",
                    sigma: str = "sigma") -> DataFrame:
    """Mean NLL and CRPS of normal predictions per group (rows with
    ``sigma <= 0`` left out)."""
    a, m, s = F.col(actual), F.col(mu), F.col(sigma)
    ok = df.where(s > 0)
    return ok.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(gaussian_nll(a, m, s)).alias("nll"),
        F.avg(gaussian_crps(a, m, s)).alias("crps"),
    )


def calibrate_scale(df: DataFrame, group: Sequence[str], target: float = 0.95, steps: int = 50,
                    lo: float = 1.0, hi: float = 3.0, z: float = Z95, actual: str = "actual",
                    mu: str = "mu", sigma: str = "sigma") -> DataFrame:
    """Interval widening factor whose coverage is closest to ``target``.

    Candidates are ``steps`` evenly spaced factors from ``lo`` to ``hi``;
    all coverages come from one pass of conditional counts.  Ties go to the
    smaller factor; the gap is compared exactly in integers.
    """
    factors = [lo + (hi - lo) * j / (steps - 1) for j in range(steps)]
    a, m, s = F.col(actual), F.col(mu), F.col(sigma)

    def inside(f: float) -> Column:
        return ((m - F.lit(z * f) * s <= a) & (a <= m + F.lit(z * f) * s)).cast("long")

    counts = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(inside(f)) for f in factors]).alias("k"))
    frac = Fraction(str(target))
    cand = F.array(*[
        F.struct(
            F.abs(F.col("k")[j] * F.lit(frac.denominator) - F.lit(frac.numerator) * F.col("n")).alias("gap"),
            F.lit(f).alias("factor"),
            F.col("k")[j].alias("k"),
        ) for j, f in enumerate(factors)])
    best = F.array_min(cand)
    return counts.select(
        *group,
        best["factor"].alias("factor"),
        (F.col("k")[0] / F.col("n")).alias("coverage_before"),
        (best["k"] / F.col("n")).alias("coverage_after"),
    )


def direction_metrics(df: DataFrame, group: Sequence[str], order_keys: Sequence[str], time: str,
                      actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Correlation, agreement of level signs and of day-to-day change signs.

    Changes are taken between consecutive rows of ``order_keys`` by time;
    zero is its own sign.
    """
    w = Window.partitionBy(*order_keys).orderBy(time)
    a, p = F.col(actual), F.col(predicted)
    d = df.withColumn("_da", a - F.lag(a).over(w)).withColumn("_dp", p - F.lag(p).over(w))
    return d.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"),
        pearson(predicted, actual).alias("corr"),
        F.avg((F.signum(p) == F.signum(a)).cast("double")).alias("level_agree"),
        F.avg(F.when(F.col("_da").isNotNull() & F.col("_dp").isNotNull(),
                     (F.signum("_dp") == F.signum("_da")).cast("double"))).alias("change_agree"),
    )


def residual_acf(df: DataFrame, keys: Sequence[str], time: str, value: str = "residual",
                 max_lag: int = 40, z: float = Z95) -> DataFrame:
    """Autocorrelation at lags ``1..max_lag`` (``lag < n``) with Bartlett bands.

    Uses the series mean and the lag-0 sum of squares as denominator; lags
    count rows.  All lag products come from one window pass and one
    aggregation per series.
    """
    w = Window.partitionBy(*keys).orderBy(time)
    centred = df.withColumn("_d", F.col(value) - F.avg(value).over(Window.partitionBy(*keys)))
    lagged = centred.select(*keys, "_d", *[(F.col("_d") * F.lag("_d", k).over(w)).alias(f"_p{k}")
                                           for k in range(1, max_lag + 1)])
    sums = lagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("_d") * F.col("_d")).alias("_den"),
        F.array(*[F.coalesce(F.sum(f"_p{k}"), F.lit(0.0)) for k in range(1, max_lag + 1)]).alias("_num"))
    rows = sums.select(*keys, "n", "_den", F.posexplode("_num").alias("_i", "_s")) \
        .withColumn("lag", (F.col("_i") + 1).cast("int")).where(F.col("lag") < F.col("n"))
    acf = rows.withColumn("acf", F.when(F.col("_den") != 0, F.col("_s") / F.col("_den")))
    prior = F.coalesce(F.sum(F.col("acf") * F.col("acf")).over(
        Window.partitionBy(*keys).orderBy("lag").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return acf.select(*keys, "lag", "acf",
                      (F.lit(z) * F.sqrt((F.lit(1.0) + 2.0 * prior) / F.col("n"))).alias("band"))


def leaderboard(metrics: DataFrame, group: Sequence[str], name: str = "model_version") -> DataFrame:
    """Rank candidates per group: lowest RMSE, then higher R², then name."""
    w = Window.partitionBy(*group).orderBy(F.col("rmse").asc_nulls_last(), F.col("r2").desc_nulls_last(),
                                           F.col(name).asc())
    ranked = metrics.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("best", F.col("rank") == 1)


def percent_change(base: Column, other: Column) -> Column:
    """``100 (other - base) / |base|``; NULL when base is 0 or either is missing."""
    return F.when(base != 0, F.lit(100.0) * (other - base) / F.abs(base))


def summarize_folds(trials: DataFrame, candidate: str, score: str = "rmse", chosen: str = "chosen") -> DataFrame:
    """Mean, sample deviation, min and max of fold scores per candidate, and
    the gain of each over the chosen one in units of its own fold spread."""
    s = trials.groupBy(candidate).agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.avg(score).alias(f"mean_{score}"),
        F.stddev_samp(score).alias(f"std_{score}"),
        F.min(score).alias(f"min_{score}"),
        F.max(score).alias(f"max_{score}"),
        F.max(F.col(chosen).cast("int")).alias("_chosen"))
    # One row per candidate: a handful of rows, so a global window is cheap.
    out = s.withColumn("_ref", F.max(F.when(F.col("_chosen") == 1, F.col(f"mean_{score}"))).over(Window.partitionBy()))
    gain = F.when(F.col(f"std_{score}") != 0, (F.col(f"mean_{score}") - F.col("_ref")) / F.col(f"std_{score}"))
    return out.select(candidate, "folds", f"mean_{score}", f"std_{score}", f"min_{score}", f"max_{score}",
                      F.when(F.col("_chosen") == 1, F.lit(0.0)).otherwise(gain).alias("gain_vs_best"))
