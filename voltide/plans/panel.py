"""Jobs over the stored daily panel: returns, the EWMA target, features,
inspection and calendar handling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.operators import align
from voltide.operators.features import serving_features as _serving_features
from voltide.operators.features import training_features as _training_features
from voltide.operators.series import SERIES_KEYS, distinct_rows, series_window
from voltide.operators.volatility import ewma_std, forward_std, log_return
from voltide.sources.store import default_store, save_and_reload
from voltide.sources.tables import read_table

PANEL_COLUMNS = ("venue", "symbol", "date", "open", "high", "low", "close", "volume", "fg_index", "trend")
VALUE_COLUMNS = ("open", "high", "low", "close", "volume", "fg_index", "trend")


def load_panel(spark: SparkSession, root: str) -> DataFrame:
    """The stored panel with repeated rows counted once, partitioned by series."""
    return distinct_rows(read_table(spark, root, "panel_history"))


def panel_volatility(panel: DataFrame) -> DataFrame:
    """Panel rows with ``log_return`` and the span-5 EWMA ``volatility``."""
    return ewma_std(panel.withColumn("log_return", log_return()), "log_return")


def daily_log_returns(spark: SparkSession, root: str) -> DataFrame:
    """Log return of the close between consecutive stored rows of each series."""
    panel = load_panel(spark, root)
    return panel.select(*SERIES_KEYS, "date", "close", log_return().alias("log_return"))


def ewma_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Span-5 EWMA deviation of daily log returns for every panel row."""
    return panel_volatility(load_panel(spark, root)).select(*SERIES_KEYS, "date", "log_return", "volatility")


def volatility_term_structure(spark: SparkSession, root: str, spans: tuple[int, ...] = (5, 10, 21)) -> DataFrame:
    """EWMA volatility of every panel row at several spans side by side, as
    ``vol_<span>``: short spans above long ones mark a series that is heating up."""
    out = load_panel(spark, root).select(*SERIES_KEYS, "date", log_return().alias("log_return"))
    for span in spans:
        out = ewma_std(out, "log_return", f"vol_{span}", span=span)
    return out.drop("log_return")


def forward_volatility(spark: SparkSession, root: str, horizons: tuple[int, ...] = (5, 21, 30)) -> DataFrame:
    """Sample deviation of the next ``n`` returns, one row per panel row and ``n``."""
    returns = load_panel(spark, root).select(*SERIES_KEYS, "date", log_return().alias("log_return"))
    wide = returns.select(
        *SERIES_KEYS, "date",
        F.array(*[F.struct(F.lit(n).alias("n"), forward_std("log_return", n).alias("forward_vol"))
                  for n in horizons]).alias("h"),
    )
    return wide.select(*SERIES_KEYS, "date", F.inline("h"))


def training_features(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Features and EWMA target per series, incomplete rows dropped.

    The table is written keyed by series and date (rows clustered by series
    and sorted by date within each file) and returned as read back.
    """
    feats = _training_features(load_panel(spark, root)).sortWithinPartitions(*SERIES_KEYS, "date")
    return save_and_reload(feats, store or default_store(spark), "training_features")


def serving_features(spark: SparkSession, root: str) -> DataFrame:
    """Features for every panel row, missing values as 0."""
    return _serving_features(load_panel(spark, root))


def latest_per_series(spark: SparkSession, root: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Newest row of each series on or before ``as_of`` with its volatility
    and variance, computed from that series' rows up to ``as_of`` only."""
    panel = load_panel(spark, root)
    if as_of is not None:
        panel = panel.where(F.col("date") <= F.lit(as_of).cast("date"))
    vol = panel_volatility(panel)
    latest = vol.groupBy(*SERIES_KEYS).agg(
        F.max_by(F.struct("date", "close", "volatility"), "date").alias("r"))
    return latest.select(
        *SERIES_KEYS, "r.date", "r.close", "r.volatility",
        (F.col("r.volatility") * F.col("r.volatility")).alias("variance"))


def peak_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Highest EWMA volatility of each series and the earliest day reaching it."""
    vol = panel_volatility(load_panel(spark, root)).where(F.col("volatility").isNotNull())
    peak = vol.groupBy(*SERIES_KEYS).agg(
        F.min_by("date", F.struct(-F.col("volatility"), F.col("date"))).alias("date"),
        F.max("volatility").alias("peak"))
    return peak.select(*SERIES_KEYS, "date", "peak")


def series_head_tail(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """First and last ``n`` rows of every series, labelled by end and position."""
    panel = load_panel(spark, root)
    head_pos = F.row_number().over(series_window(SERIES_KEYS, "date")) - 1
    tail_pos = F.row_number().over(series_window(SERIES_KEYS, F.col("date").desc())) - 1
    ranked = panel.withColumn("head_pos", head_pos).withColumn("tail_pos", tail_pos)
    ends = ranked.where((F.col("head_pos") < n) | (F.col("tail_pos") < n)).select(
        "*", F.explode(F.array(
            F.when(F.col("head_pos") < n, F.struct(F.lit("head").alias("end_name"), F.col("head_pos").alias("pos"))),
            F.when(F.col("tail_pos") < n, F.struct(F.lit("tail").alias("end_name"), F.col("tail_pos").alias("pos"))),
        )).alias("e"))
    return ends.where(F.col("e").isNotNull()).select(
        *SERIES_KEYS, "e.end_name", F.col("e.pos").cast("int").alias("pos"), "date", *VALUE_COLUMNS)


def panel_time_slice(
    spark: SparkSession, root: str,
    start: dt.date | str | None = None, end: dt.date | str | None = None, closed: str = "both",
    as_of: dt.date | str | None = None, days: int | None = None,
) -> DataFrame:
    """Panel rows within ``[start, end]`` (``closed='both'``), ``[start, end)``
    (``closed='left'``), or the trailing ``days`` up to ``as_of``."""
    panel = read_table(spark, root, "panel_history")
    cond = align.time_slice_condition("date", start, end, closed, as_of, days)
    return distinct_rows(panel.where(cond)).select(*PANEL_COLUMNS)


def fill_calendar_gaps(spark: SparkSession, root: str,
                       start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Every calendar day of each series, values carried forward per column."""
    panel = load_panel(spark, root)
    filled = align.fill_gaps(panel, list(VALUE_COLUMNS), start=start, end=end)
    return filled.select(*SERIES_KEYS, "date", "filled", *VALUE_COLUMNS)


def missing_dates(spark: SparkSession, root: str,
                  start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """Calendar days without a stored row, per series."""
    panel = read_table(spark, root, "panel_history").select(*SERIES_KEYS, "date")
    return align.missing_dates(panel, start=start, end=end)
