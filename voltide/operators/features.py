"""Feature tables for training and serving, and column selection helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltide.operators.series import SERIES_KEYS, series_window
from voltide.operators.volatility import ewma_std, log_return, rolling_std

# Model inputs, in the order models and sequence windows use them.
FEATURES: tuple[str, ...] = (
    "close", "volume", "trend", "fg_index", "log_return",
    "hl_spread", "momentum_3", "vol_change", "rolling_std_5",
)
TARGET = "volatility"
# Numeric columns of the feature table, target included.
FEATURE_TABLE_NUMERIC: tuple[str, ...] = FEATURES + (TARGET,)


def add_price_features(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, time: str = "date",
                       momentum: int = 3, rolling: int = 5) -> DataFrame:
    """Return, spreads, momentum, volume change and rolling deviation.

    Lags count rows of the series.  ``log_return`` is NULL for non-positive
    closes; ``rolling_std_5`` is NULL unless all of its rows have a return.
    """
    w = series_window(keys, time)
    return (
        df.withColumn("log_return", log_return("close", keys, time))
        .withColumn("hl_spread", F.col("high") - F.col("low"))
        .withColumn("co_spread", F.col("close") - F.col("open"))
        .withColumn(f"momentum_{momentum}", F.col("close") - F.lag("close", momentum).over(w))
        .withColumn("vol_change", F.col("volume") - F.lag("volume").over(w))
        .withColumn(f"rolling_std_{rolling}", rolling_std("log_return", rolling, keys, time))
    )


def training_features(panel: DataFrame, keys: Sequence[str] = SERIES_KEYS, time: str = "date") -> DataFrame:
    """Features and EWMA target for model training.

    ``panel`` must already hold one row per series and day.  Rows with any
    missing input are dropped first, then the target is computed over the
    remaining rows in order, and rows without a target are dropped.
    """
    feats = add_price_features(panel, keys, time)
    complete = feats.dropna(subset=list(FEATURES))
    target = ewma_std(complete, "log_return", TARGET, keys, time)
    return target.where(F.col(TARGET).isNotNull()).select(*keys, time, *FEATURES, TARGET)


SERVING_COLUMNS: tuple[str, ...] = (
    "close", "volume", "trend", "fg_index", "log_return", "hl_spread",
    "co_spread", "momentum_3", "vol_change", "rolling_std_5",
)


def serving_features(panel: DataFrame, keys: Sequence[str] = SERIES_KEYS, time: str = "date") -> DataFrame:
    """Features for scoring: every row is kept and missing values become 0."""
    feats = add_price_features(panel, keys, time).select(*keys, time, *SERVING_COLUMNS)
    return feats.fillna(0, subset=list(SERVING_COLUMNS))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns, in schema order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def conform(df: DataFrame, renames: dict[str, str] | None = None, casts: dict[str, str] | None = None,
            order: Sequence[str] | None = None) -> DataFrame:
    """Rename, cast and reorder columns; columns not in ``order`` are dropped."""
    if renames:
        df = df.withColumnsRenamed(renames)
    if casts:
        df = df.withColumns({c: F.col(c).cast(t) for c, t in casts.items()})
    if order:
        df = df.select(*order)
    return df


def select_features(df: DataFrame, drop: Sequence[str] = (), features: Sequence[str] = FEATURES) -> list[str]:
    """Feature names left after removing collinear or target-like columns."""
    return [c for c in features if c not in set(drop)]
