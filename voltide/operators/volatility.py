"""Returns and volatility measures over daily series.

All windows partition by the series keys and order by time, and lags count
rows, not calendar days.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltide.operators.series import SERIES_KEYS, positive, series_window


def log_return(close: str = "close", keys: Sequence[str] = SERIES_KEYS, time: str = "date") -> Column:
    """``ln(close / previous row's close)``; NULL on a series' first row and
    whenever either close is NULL, NaN or not positive."""
    now = F.col(close)
    prev = F.lag(now).over(series_window(keys, time))
    return F.when(positive(now) & positive(prev), F.ln(now / prev))


def rolling_std(x: str, n: int = 5, keys: Sequence[str] = SERIES_KEYS, time: str = "date") -> Column:
    """Sample deviation of ``x`` over this row and the ``n - 1`` before it;
    NULL unless all ``n`` rows exist and are non-null."""
    frame = series_window(keys, time).rowsBetween(1 - n, 0)
    return F.when(F.count(x).over(frame) == n, F.stddev_samp(x).over(frame))


def forward_std(x: str, n: int, keys: Sequence[str] = SERIES_KEYS, time: str = "date") -> Column:
    """Sample deviation of ``x`` over the next ``n`` rows, excluding this one;
    NULL unless all ``n`` exist and are non-null."""
    frame = series_window(keys, time).rowsBetween(1, n)
    return F.when(F.count(x).over(frame) == n, F.stddev_samp(x).over(frame))


def ewma_std(
    df: DataFrame,
    x: str,
    out: str = "volatility",
    keys: Sequence[str] = SERIES_KEYS,
    time: str = "date",
    span: float = 5.0,
    block: int | None = None,
) -> DataFrame:
    """Exponentially weighted standard deviation of ``x`` per series.

    Adjusted, mean-centred and bias-corrected: with ``a = 2 / (span + 1)``
    the observation ``i`` rows back weighs ``w = (1 - a)^i``; over non-null
    values up to this row ``W = sum w``, ``m = sum w x / W`` and
    ``var = sum w (x - m)^2 / (W - sum w^2 / W)``.  NULL with fewer than two
    non-null values.  NULL rows add no term but still age the weights, and
    carry the value of the latest non-null row (the ratio does not change).
    When the bias-correction denominator is not positive in double precision
    (one value dominating after a very long NULL run) the result is NULL.

    The weighted sums are a linear recurrence, evaluated with ordinary
    window sums: rows are cut into blocks of ``block`` positions (by default
    so many that the weights fall to about 1e-45 over a block, 256 for span 5); inside a
    block each value is weighted by ``(1 - a)^-(offset)`` and a running sum
    is rescaled by ``(1 - a)^offset`` at the current row; the previous
    block's total carries in, aged by ``(1 - a)^block``.  Older blocks weigh
    less than ``(1 - a)^block`` relative to the
    current row and vanish in double precision.  Values are shifted by the
    series' first value, which leaves the variance unchanged, keeps the
    one-pass sums well conditioned and, being known from the first row on,
    keeps every result independent of later rows.  Every step is a window sum or an arithmetic
    expression, so the work per row is constant and runs in generated code.
    """
    decay = 1.0 - 2.0 / (span + 1.0)
    inv = 1.0 / decay
    block = block or round(103.8 / math.log(inv))
    t = {k: f"__{out}_{k}" for k in ("pos", "blk", "off", "y", "c", "n", "t0", "t1", "t2", "tq", "raw")}
    present = F.col(x).isNotNull() & ~F.isnan(F.col(x))
    by_time = series_window(keys, time)
    in_block = Window.partitionBy(*keys, t["blk"]).orderBy(time).rowsBetween(Window.unboundedPreceding, 0)
    prev_block = Window.partitionBy(*keys).orderBy(t["blk"]).rangeBetween(-1, -1)
    staged = (
        df.withColumn(t["pos"], F.row_number().over(by_time) - 1)
        .withColumn(t["c"], F.first(F.when(present, F.col(x)), ignorenulls=True).over(
            Window.partitionBy(*keys).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn(t["n"], F.count(F.when(present, F.lit(1))).over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn(t["blk"], F.floor(F.col(t["pos"]) / block))
        .withColumn(t["off"], F.col(t["pos"]) - F.col(t["blk"]) * block)
        .withColumn(t["y"], F.when(present, F.col(x) - F.col(t["c"])))
        .withColumn(t["t0"], F.when(present, F.pow(F.lit(inv), F.col(t["off"]))))
        .withColumn(t["tq"], F.when(present, F.pow(F.lit(inv * inv), F.col(t["off"]))))
        .withColumn(t["t1"], F.col(t["t0"]) * F.col(t["y"]))
        .withColumn(t["t2"], F.col(t["t0"]) * F.col(t["y"]) * F.col(t["y"]))
    )
    age = F.pow(F.lit(decay), F.col(t["off"]))
    carry, carry_q = F.lit(decay ** block), F.lit(decay ** (2 * block))

    def total(term: str, carry_factor) -> Column:
        here = F.coalesce(F.sum(term).over(in_block), F.lit(0.0))
        before = F.coalesce(F.sum(term).over(prev_block), F.lit(0.0))
        return here + carry_factor * before

    w = age * total(t["t0"], carry)
    s1 = age * total(t["t1"], carry)
    s2 = age * total(t["t2"], carry)
    q = age * age * total(t["tq"], carry_q)
    sums = staged.select("*", w.alias("_w"), s1.alias("_s1"), s2.alias("_s2"), q.alias("_q"))
    denom = F.col("_w") - F.col("_q") / F.col("_w")
    ss = F.col("_s2") - F.col("_s1") * F.col("_s1") / F.col("_w")
    value = F.when(present & (F.col(t["n"]) >= 2) & (denom > 0), F.sqrt(F.greatest(ss, F.lit(0.0)) / denom))
    sums = sums.withColumn(t["raw"], value)
    # Rows with a value keep their own result (NULL included); NULL rows
    # take the latest valued row's.
    own = F.when(present, F.struct(F.col(t["raw"]).alias("v")))
    carried = F.last(own, ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0))["v"]
    return sums.withColumn(out, carried).drop(*t.values(), "_w", "_s1", "_s2", "_q")
