"""Distance between two samples of a measure, to detect that its distribution has moved."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltide.operators.running import running_totals
from voltide.sources.store import Workspace


def two_sample_distance(values: DataFrame, keys: Sequence[str], value: str = "value", recent: str = "recent") -> DataFrame:
    """How far the ``recent`` values of each group have moved from the earlier ones.

    ``distance`` is the largest difference, over all x, between the shares of
    earlier and of recent values up to x (the two-sample Kolmogorov-Smirnov
    statistic), null if either side is empty.  Null and NaN values are left
    out; equal values count together, so ties are exact.  Only distinct
    values and their counts are put in order, by running totals that no task
    holds whole.

    Returns the keys, ``n_before``, ``n_recent``, ``mean_before``,
    ``mean_recent`` and ``distance``.
    """
    keys = list(keys)
    work = Workspace(values.sparkSession, "drift")
    known = values.where(F.col(value).isNotNull() & ~F.isnan(value))
    counts = work.save(known.groupBy(*keys, value).agg(F.count_if(~F.col(recent)).alias("before"), F.count_if(recent).alias("recent")), "value-counts")
    ordered = running_totals(counts, keys, [value], {"earlier_before": F.col("before"), "earlier_recent": F.col("recent")}, work)

    def total(side):
        return F.sum(side).alias(f"n_{side}")

    def mean(side):
        return F.try_divide(F.sum(F.col(side) * F.col(value)), F.sum(side)).alias(f"mean_{side}")

    sizes = counts.groupBy(*keys).agg(total("before"), total("recent"), mean("before"), mean("recent"))
    up_to = [F.try_divide(F.col(f"earlier_{side}") + F.col(side), F.col(f"n_{side}")) for side in ("before", "recent")]
    distances = ordered.join(sizes, keys).groupBy(*keys).agg(F.max(F.abs(up_to[0] - up_to[1])).alias("distance"))
    return sizes.join(distances, keys)
