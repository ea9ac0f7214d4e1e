"""Time-ordered splits, folds, look-back windows and input perturbations.

All positions count rows of a series in time order.  Random choices are
pure functions of a seed and the row's identity (hashes), never of the
partitioning or of execution order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltide.operators.series import SERIES_KEYS, series_window


def chrono_split(df: DataFrame, train: float = 0.6, validation: float = 0.2,
                 keys: Sequence[str] = SERIES_KEYS, time: str = "date") -> DataFrame:
    """Label rows ``train`` / ``validation`` / ``test`` by position: the first
    ``floor(train n)`` rows, the next ``floor(validation n)``, then the rest.
    Adds ``row_index`` (from 0) and ``split``."""
    idx = F.row_number().over(series_window(keys, time)) - 1
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    staged = df.withColumn("row_index", idx.cast("long")).withColumn("_n", n)
    n_train = F.floor(F.col("_n") * F.lit(train))
    n_val = F.floor(F.col("_n") * F.lit(validation))
    split = (F.when(F.col("row_index") < n_train, "train")
             .when(F.col("row_index") < n_train + n_val, "validation").otherwise("test"))
    return staged.withColumn("split", split).drop("_n")


def next_in_split(df: DataFrame, value: str = "volatility", keys: Sequence[str] = SERIES_KEYS,
                  time: str = "date", split: str = "split") -> DataFrame:
    """Pair each row with the next row's ``value`` and date in the same
    series and split; the last row of each split has no pair and is
    dropped."""
    w = Window.partitionBy(*keys, split).orderBy(time)
    paired = df.withColumn("target_date", F.lead(time).over(w)).withColumn("target_next", F.lead(value).over(w))
    return paired.where(F.col("target_date").isNotNull())


def time_series_folds(df: DataFrame, k: int = 4, keys: Sequence[str] = SERIES_KEYS, time: str = "date") -> DataFrame:
    """Expanding-window folds per series: with ``m = floor(n / (k + 1))``
    fold ``i`` tests rows ``n - (k - i) m`` to ``n - (k - i - 1) m - 1`` and
    trains on every earlier row.  Adds ``fold`` and ``role``."""
    idx = F.row_number().over(series_window(keys, time)) - 1
    staged = df.withColumn("_i", idx).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    staged = staged.withColumn("_m", F.floor(F.col("_n") / (k + 1)))
    folds = staged.where(F.col("_m") > 0).withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    start = F.col("_n") - (F.lit(k) - F.col("fold")) * F.col("_m")
    role = F.when(F.col("_i") < start, "train").when(F.col("_i") < start + F.col("_m"), "test")
    return folds.withColumn("role", role).where(F.col("role").isNotNull()) \
        .withColumn("fold", F.col("fold").cast("int")).drop("_i", "_n", "_m")


def look_back_windows(df: DataFrame, features: Sequence[str], window: int = 20,
                      keys: Sequence[str] = SERIES_KEYS, time: str = "date") -> DataFrame:
    """``x``: feature vectors of the ``window`` rows just before each row,
    oldest first; NULL when the series has fewer earlier rows."""
    frame = series_window(keys, time).rowsBetween(-window, -1)
    vec = F.array(*[F.col(c).cast("double") for c in features])
    return df.withColumn("x", F.when(F.count(F.lit(1)).over(frame) == window, F.collect_list(vec).over(frame)))


def horizon_labels(df: DataFrame, value: str, horizon: int = 1,
                   keys: Sequence[str] = SERIES_KEYS, time: str = "date") -> DataFrame:
    """``y``: this row's ``value`` and the next ``horizon - 1``; NULL when
    the series ends too soon."""
    frame = series_window(keys, time).rowsBetween(0, horizon - 1)
    return df.withColumn("y", F.when(F.count(F.lit(1)).over(frame) == horizon,
                                     F.collect_list(F.col(value)).over(frame)))


def unit_uniform(seed: int, *parts: Column) -> Column:
    """A uniform draw in (0, 1) determined by ``seed`` and ``parts``."""
    mant = F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(1 << 53))
    return (mant.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


def normal_draw(seed: int, *parts: Column) -> Column:
    """A standard normal draw (Box-Muller) determined by ``seed`` and ``parts``."""
    u1 = unit_uniform(seed, *parts, F.lit(1))
    u2 = unit_uniform(seed, *parts, F.lit(2))
    return F.sqrt(F.lit(-2.0) * F.ln(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def mask_cells(df: DataFrame, ratio: float = 0.2, seed: int = 42, ident: Sequence[str] = (*SERIES_KEYS, "date"),
               x: str = "x") -> DataFrame:
    """Zero exactly ``floor(ratio * cells)`` cells of each window ``x``.

    Cells are ranked by a hash of seed, the row identity and the flat
    position (row-major from 0); the lowest ranks are hidden.  ``masked``
    lists the hidden positions in ascending order.
    """
    width = F.size(F.col(x)[0])
    cells = F.size(F.col(x)) * width
    n_mask = F.floor(F.lit(ratio) * cells).cast("int")
    positions = F.sequence(F.lit(0), cells - 1)
    ranked = F.transform(positions, lambda p: F.struct(
        F.xxhash64(F.lit(seed), *[F.col(c) for c in ident], p).alias("h"), p.alias("p")))
    chosen = F.slice(F.array_sort(ranked), 1, n_mask)
    masked = F.array_sort(F.transform(chosen, lambda s: s["p"]))
    staged = df.withColumn("masked", F.when(n_mask > 0, masked).otherwise(F.array().cast("array<int>")))
    hidden = F.transform(F.col(x), lambda row, i: F.transform(
        row, lambda v, j: F.when(F.array_contains(F.col("masked"), i * F.size(row) + j), F.lit(0.0)).otherwise(v)))
    return staged.withColumn(x, hidden)


def add_noise(df: DataFrame, columns: Sequence[str], levels: Sequence[float] = (0.0, 0.02, 0.05, 0.1), seed: int = 42,
              ident: Sequence[str] = (*SERIES_KEYS, "date")) -> DataFrame:
    """One copy of each row per noise level, with independent ``N(0, level)``
    noise added to each column (level 0 leaves the values unchanged)."""
    copies = df.withColumn("level", F.explode(F.array(*[F.lit(float(v)) for v in levels])))
    ids = [F.col(c).cast("string") for c in ident]
    noisy = {c: F.col(c).cast("double") + F.col("level") * normal_draw(seed, *ids, F.col("level"), F.lit(c))
             for c in columns}
    return copies.withColumns(noisy)
