"""Column statistics for data audits and model diagnostics.

Quantiles are exact (linear interpolation between order statistics, the
position ``p (n - 1)`` counted from 0) and computed from value counts with a
distributed rank.  No group of values is ever held by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltide.functions.normal import SQRT_2PI
from voltide.sources.store import default_store, save_and_reload


def unpivot_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = (),
                   name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form ``(keep..., column_name, value)`` of numeric columns, NULL
    and NaN values dropped."""
    long = df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])).alias("_u")
    ).select(*keep, f"_u.{name}", f"_u.{value}")
    return long.where(F.col(value).isNotNull() & ~F.isnan(value))


def exact_quantiles(long: DataFrame, keys: Sequence[str], probs: Sequence[float], value: str = "value") -> DataFrame:
    """Exact quantiles ``(keys..., p, q)`` of ``value`` per key group; groups with a null key are left out.

    Only distinct values and their counts are ordered, so a value that most
    rows share is one row.  The counts are range-partitioned and written with
    their partition's number; the sizes of the partitions before it and a
    running sum inside it then give each value the ranks it holds.
    """
    keys = list(keys)
    spark = long.sparkSession
    counts = save_and_reload(
        long.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
        .repartitionByRange(*keys, value).withColumn("_part", F.spark_partition_id()),
        default_store(spark), "value-counts")
    group = Window.partitionBy(*keys)
    parts = counts.groupBy(*keys, "_part").agg(F.sum("_n").alias("_size")).select(
        *keys, "_part", "_size", F.sum("_size").over(group).alias("_total"),
        (F.sum("_size").over(group.orderBy("_part")) - F.col("_size")).alias("_before"))
    position = F.col("p") * (F.col("_total") - 1)
    ranks = (parts.select("*", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
             .withColumn("_share", position - F.floor(position))
             .withColumn("_rank", F.explode(F.array_distinct(F.array(F.floor(position), F.ceil(position)))))
             .where((F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_size")))
             .select(*keys, "_part", "_before", "p", "_share", "_rank"))
    up_to = F.sum("_n").over(Window.partitionBy(*keys, "_part").orderBy(value))
    place = F.col("_rank") - F.col("_before")
    picked = (counts.withColumn("_up_to", up_to).join(ranks, [*keys, "_part"])
              .where((place >= F.col("_up_to") - F.col("_n")) & (place < F.col("_up_to"))))
    ends = picked.groupBy(*keys, "p").agg(F.max("_share").alias("_share"), F.min(value).alias("_low"), F.max(value).alias("_high"))
    return ends.select(*keys, "p", F.when(F.col("_low") == F.col("_high"), F.col("_low"))
                       .otherwise(F.col("_low") + F.col("_share") * (F.col("_high") - F.col("_low"))).alias("q"))


def quantile_table(long: DataFrame, keys: Sequence[str], named: dict[str, float], value: str = "value") -> DataFrame:
    """Wide form of :func:`exact_quantiles`: one column per named probability."""
    q = exact_quantiles(long, keys, list(named.values()), value)
    return q.groupBy(*keys).agg(*[F.max(F.when(F.col("p") == float(p), F.col("q"))).alias(name)
                                  for name, p in named.items()])


def pearson(x: str, y: str) -> Column:
    """Pearson correlation over rows where both are non-null; NULL with
    fewer than two rows or zero variance (never NaN)."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
    return F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))


def correlation_pairs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``(col_a, col_b, r)`` for every ordered pair of distinct columns.

    Pearson over rows where both are non-null; NULL with fewer than two
    such rows or zero variance.  A first pass finds means and null counts;
    the second sums products of values shifted by those means (the
    correlation does not depend on the shift, and shifting avoids
    cancellation).  Without nulls that is one sum per pair; with nulls each
    pair also sums its own complete rows.  ``r(a, b)`` and ``r(b, a)`` are
    the same value.
    """
    cols = list(columns)
    k = len(cols)
    first = df.agg(F.count(F.lit(1)).alias("n"), *[F.count(c).alias(f"c{i}") for i, c in enumerate(cols)],
                   *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    n = first["n"]
    mean = [first[f"m{i}"] or 0.0 for i in range(k)]
    z = [F.col(c).cast("double") - F.lit(mean[i]) for i, c in enumerate(cols)]
    complete = all(first[f"c{i}"] == n for i in range(k))
    pairs = [(i, j) for i in range(k) for j in range(i + 1, k)]
    if complete:
        exprs = [F.sum(z[i] * z[j]).alias(f"p{i}_{j}") for i in range(k) for j in range(i, k)]
        exprs += [F.sum(z[i]).alias(f"s{i}") for i in range(k)]
        r = df.agg(*exprs).first()
        stats = {}
        for i, j in pairs:
            stats[(i, j)] = (n, r[f"s{i}"], r[f"s{j}"], r[f"p{i}_{i}"], r[f"p{j}_{j}"], r[f"p{i}_{j}"])
    else:
        exprs = []
        for i, j in pairs:
            both = z[i].isNotNull() & z[j].isNotNull()
            zi, zj = F.when(both, z[i]), F.when(both, z[j])
            exprs += [F.count(zi).alias(f"n{i}_{j}"), F.sum(zi).alias(f"a{i}_{j}"), F.sum(zj).alias(f"b{i}_{j}"),
                      F.sum(zi * zi).alias(f"aa{i}_{j}"), F.sum(zj * zj).alias(f"bb{i}_{j}"),
                      F.sum(zi * zj).alias(f"ab{i}_{j}")]
        r = df.agg(*exprs).first()
        stats = {(i, j): tuple(r[f"{p}{i}_{j}"] for p in ("n", "a", "b", "aa", "bb", "ab")) for i, j in pairs}
    rows = []
    for (i, j), (m, sa, sb, saa, sbb, sab) in stats.items():
        value = None
        if m and m >= 2:
            va, vb = saa - sa * sa / m, sbb - sb * sb / m
            if va > 0 and vb > 0:
                value = float(min(1.0, max(-1.0, (sab - sa * sb / m) / np.sqrt(va * vb))))
        rows += [(cols[i], cols[j], value), (cols[j], cols[i], value)]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, r double")


def gram_matrix(df: DataFrame, columns: Sequence[str], centred: bool = False) -> tuple[np.ndarray, int]:
    """``X'X`` over rows with all columns non-null, from one aggregation
    (optionally with columns centred by their means)."""
    k = len(columns)
    rows = df.dropna(subset=list(columns))
    exprs = [F.count(F.lit(1)).alias("n")] + [F.sum(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(columns)]
    exprs += [F.sum(F.col(a).cast("double") * F.col(b).cast("double")).alias(f"g{i}_{j}")
              for i, a in enumerate(columns) for j, b in enumerate(columns) if j >= i]
    r = rows.agg(*exprs).first()
    n = int(r["n"])
    g = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            g[i, j] = g[j, i] = (r[f"g{i}_{j}"] or 0.0)
    if centred and n > 0:
        s = np.array([r[f"s{i}"] or 0.0 for i in range(k)])
        g = g - np.outer(s, s) / n
    return g, n


def variance_inflation(df: DataFrame, columns: Sequence[str], centred: bool = False) -> list[tuple[str, float | None]]:
    """``vif_i = G_ii * inv(G)_ii`` with ``G = X'X``; all NULL when ``G`` is
    singular.  Without centring this is the uncentred VIF (no constant).

    ``G`` is first scaled to a unit diagonal, which leaves the result as it
    is and lets columns of very different magnitudes count alike."""
    g, n = gram_matrix(df, columns, centred)
    if n == 0 or (np.diag(g) <= 0).any():
        return [(c, None) for c in columns]
    size = np.sqrt(np.diag(g))
    g = g / np.outer(size, size)
    if np.linalg.matrix_rank(g) < len(columns):
        return [(c, None) for c in columns]
    inv = np.linalg.inv(g)
    return [(c, float(g[i, i] * inv[i, i])) for i, c in enumerate(columns)]


def kernel_density(df: DataFrame, group: str, value: str, points: int = 100) -> DataFrame:
    """Gaussian KDE per group on a shared grid from the overall min to max.

    Bandwidth is Scott's ``s n^(-1/5)`` with the sample deviation; a group
    with fewer than two values or ``s = 0`` gets NULL densities.  All grid
    sums come from one aggregation.
    """
    vals = df.where(F.col(value).isNotNull() & ~F.isnan(value))
    lo, hi = vals.agg(F.min(value), F.max(value)).first()
    if lo is None:
        return df.sparkSession.createDataFrame([], f"{group} string, g int, value double, density double")
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    grid = [lo + g * step for g in range(points)]
    if points > 1:
        grid[-1] = hi
    stats = vals.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp(value).alias("_s"))
    bw = stats.withColumn("_h", F.when(F.col("_s") > 0, F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))))
    j = vals.join(bw.select(group, "_h"), group)
    sums = j.groupBy(group).agg(*[
        F.sum(F.exp(-0.5 * F.pow((F.lit(x) - F.col(value)) / F.col("_h"), 2))).alias(f"d{g}")
        for g, x in enumerate(grid)])
    out = sums.join(bw, group).select(group, F.inline(F.array(*[
        F.struct(F.lit(g).alias("g"), F.lit(x).alias("value"),
                 F.when((F.col("_n") >= 2) & (F.col("_s") > 0),
                        F.col(f"d{g}") / (F.col("_n") * F.col("_h") * F.lit(SQRT_2PI))).alias("density"))
        for g, x in enumerate(grid)])))
    return out
