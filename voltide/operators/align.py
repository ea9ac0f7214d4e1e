"""Joins and set operations that align daily series: calendars, gap
filling, as-of lookups, upserts and reconciliation.

Daily as-of lookups are expressed as equi-joins on a calendar day: the
right side is expanded to one row per day it is valid for.  That keeps the
join distributed on ``(keys, day)`` (hot series spread over their days) and
lets Spark broadcast the lookup only when its measured size allows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltide.operators.series import SERIES_KEYS, series_window


def _as_date(value: dt.date | str) -> Column:
    return F.lit(str(value)).cast("date")


def time_slice_condition(
    time: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    closed: str = "both",
    as_of: dt.date | str | None = None,
    days: int | None = None,
) -> Column:
    """Filter for a closed or half-open range, or the trailing ``days`` up to
    ``as_of`` (``(as_of - days, as_of]``).  Built from literals so Catalyst
    pushes it into the scan."""
    t = F.col(time)
    if as_of is not None or days is not None:
        if as_of is None or days is None:
            raise ValueError("a trailing window needs both as_of and days")
        return (t > F.date_sub(_as_date(as_of), int(days))) & (t <= _as_date(as_of))
    if closed not in ("both", "left"):
        raise ValueError(f"closed must be 'both' or 'left', not {closed!r}")
    cond = F.lit(True)
    if start is not None:
        cond = cond & (t >= _as_date(start))
    if end is not None:
        cond = cond & ((t <= _as_date(end)) if closed == "both" else (t < _as_date(end)))
    return cond


def calendar(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, time: str = "date",
             start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """One row per series and calendar day from ``start`` to ``end``
    (inclusive; by default the series' own first and last day)."""
    bounds = df.groupBy(*keys).agg(F.min(time).alias("_lo"), F.max(time).alias("_hi"))
    lo = _as_date(start) if start is not None else F.col("_lo")
    hi = _as_date(end) if end is not None else F.col("_hi")
    days = F.when(lo <= hi, F.sequence(lo, hi, F.expr("INTERVAL 1 DAY")))
    return bounds.select(*keys, F.explode(days).alias(time))


def missing_dates(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, time: str = "date",
                  start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Calendar days with no row, per series."""
    stored = df.select(*keys, time).distinct()
    return calendar(stored, keys, time, start, end).join(stored, [*keys, time], "left_anti")


def fill_gaps(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = SERIES_KEYS, time: str = "date",
              start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Insert missing calendar days and carry each column's latest non-null
    value forward (columns independently; leading gaps stay NULL).

    Stored rows before ``start`` still feed the carry; ``filled`` marks
    inserted days.
    """
    days = calendar(df, keys, time, start, end).withColumn("_cal", F.lit(True))
    stored = df.withColumn("_stored", F.lit(True))
    both = days.join(stored, [*keys, time], "full_outer")
    w = series_window(keys, time).rowsBetween(Window.unboundedPreceding, 0)
    carried = both.select(
        *keys, time, "_cal",
        F.col("_stored").isNull().alias("filled"),
        *[F.last(c, ignorenulls=True).over(w).alias(c) for c in columns],
    )
    return carried.where(F.col("_cal")).drop("_cal")


def asof_join_daily(
    left: DataFrame,
    right: DataFrame,
    right_values: Sequence[str],
    keys: Sequence[str] = (),
    left_time: str = "date",
    right_time: str = "date",
    matched_time: str = "matched_date",
) -> DataFrame:
    """For each left row, the latest right row dated on or before it.

    ``right`` must hold at most one row per ``(keys, right_time)``.  Each
    right row is valid up to the day before the next one, so the lookup is an
    equi-join on ``(keys, day)``; left days after the last right row ask for
    that row's own day.  Never looks forward; left rows before the first
    right row get NULLs.  Only the right side, a daily table, is read twice.
    """
    keys = list(keys)
    in_order = Window.partitionBy(*keys).orderBy(right_time)
    spans = right.select(*keys, *right_values, F.col(right_time).alias(matched_time),
                         F.coalesce(F.date_sub(F.lead(right_time).over(in_order), 1), F.col(right_time)).alias("_to"))
    lookup = spans.select(*keys, *right_values, matched_time,
                          F.explode(F.sequence(matched_time, "_to", F.expr("INTERVAL 1 DAY"))).alias("_day"))
    if keys:
        last = right.groupBy(*keys).agg(F.max(right_time).alias("_last"))
        asking = left.join(last, keys, "left")
    else:
        asking = left.withColumn("_last", F.lit(right.agg(F.max(right_time)).first()[0]).cast("date"))
    asking = asking.withColumn("_ask", F.when(F.col(left_time) > F.col("_last"), F.col("_last")).otherwise(F.col(left_time)))
    cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in keys] + [F.col("l._ask") == F.col("r._day")]
    joined = asking.alias("l").join(lookup.alias("r"), cond, "left")
    return joined.select(*[F.col(f"l.{c}") for c in left.columns], *[F.col(f"r.{c}") for c in right_values],
                         F.col(f"r.{matched_time}"))


def combine_first(base: DataFrame, update: DataFrame, on: Sequence[str], columns: Sequence[str],
                  prefer: str = "base") -> DataFrame:
    """Cell-wise upsert: the union of both sides' keys; per cell the
    preferred side's non-null value wins, else the other side's."""
    if prefer not in ("base", "update"):
        raise ValueError("prefer must be 'base' or 'update'")
    first, second = ("__b_", "__u_") if prefer == "base" else ("__u_", "__b_")
    # Fresh names on both sides keep the join unambiguous when the update
    # was itself derived from the base.
    b = base.select(*[F.col(c).alias(f"__b_{c}") for c in [*on, *columns]])
    u = update.select(*[F.col(c).alias(f"__u_{c}") for c in [*on, *columns]])
    cond = [F.col(f"__b_{k}") == F.col(f"__u_{k}") for k in on]
    joined = b.join(u, cond, "full_outer")
    return joined.select(
        *[F.coalesce(F.col(f"__b_{k}"), F.col(f"__u_{k}")).alias(k) for k in on],
        *[F.coalesce(F.col(f"{first}{c}"), F.col(f"{second}{c}")).alias(c) for c in columns],
    )


def common_dates(frames: Sequence[DataFrame], time: str = "date") -> DataFrame:
    """Dates present in every frame."""
    out = frames[0].select(time)
    for f in frames[1:]:
        out = out.intersect(f.select(time))
    return out
