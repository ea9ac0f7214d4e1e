"""The series convention shared by all operators.

A series is the set of rows sharing the key columns (``venue``, ``symbol``
for market data) ordered by a time column.  Every windowed operator
partitions by the keys only, so one hash exchange on the keys serves all
windows of a plan; series never influence each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SERIES_KEYS: tuple[str, ...] = ("venue", "symbol")


def series_window(keys: Sequence[str] = SERIES_KEYS, time: str = "date", *tiebreak: str) -> WindowSpec:
    """``Window.partitionBy(keys).orderBy(time, *tiebreak)``."""
    return Window.partitionBy(*keys).orderBy(time, *tiebreak)


def by_series(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Hash-partition rows by series so later windows and groupings on the
    keys reuse this one exchange (AQE may still coalesce partitions)."""
    return df.repartition(*keys)


def distinct_rows(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Rows equal in every column count once.

    The exchange is on the series keys, not on all columns, so the
    de-duplication and the windows that follow share it.
    """
    return by_series(df, keys).dropDuplicates()


def positive(c: Column) -> Column:
    """True when a double is a finite-or-infinite number above zero (not NULL, not NaN)."""
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; other values pass through."""
    return F.when(~F.isnan(c), c)


def numbered(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, time: str = "date",
             name: str = "row_index") -> DataFrame:
    """Row position within each series, from 0, in time order."""
    return df.withColumn(name, F.row_number().over(series_window(keys, time)) - 1)


_ID_OFFSET = 2 ** 63
_ID_SPAN = 10 ** 20


def order_key(time: Column, tiebreak: Column, time_is_timestamp: bool = True) -> Column:
    """One exact, orderable value for the pair ``(time, tiebreak)``.

    ``time`` (a timestamp, as microseconds, or a whole number) is scaled by
    ``10^20`` and the shifted 64-bit ``tiebreak`` is added, as a
    ``decimal(38, 0)``.  Unlike a struct, a decimal is a fixed-size
    aggregation buffer, so ``min_by`` / ``max_by`` on it run as hash
    aggregations with map-side partial results.
    """
    t = F.unix_micros(time.cast("timestamp")) if time_is_timestamp else time.cast("long")
    dec = "decimal(38,0)"
    return t.cast(dec) * F.lit(str(_ID_SPAN)).cast(dec) + (tiebreak.cast(dec) + F.lit(str(_ID_OFFSET)).cast(dec))


def pick_by(df: DataFrame, keys: Sequence[str], columns: Sequence[str], order: Column,
            largest: bool = True) -> DataFrame:
    """One row per key: ``columns`` of the row with the largest (or
    smallest) ``order``.  ``order`` must be a single orderable value that is
    unique within a key (such as :func:`order_key`), so every column comes
    from the same row; each pick is a hash aggregation with map-side
    partial results."""
    pick = F.max_by if largest else F.min_by
    return df.groupBy(*keys).agg(*[pick(c, order).alias(c) for c in columns])
