"""Jobs that prepare model inputs: the feature table, splits, folds,
look-back windows, augmentation and scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.operators import splits
from voltide.operators.features import FEATURE_TABLE_NUMERIC, FEATURES, TARGET
from voltide.operators.features import training_features as _training_features
from voltide.operators.scaling import Scaler, fit_scaler
from voltide.operators.series import SERIES_KEYS, distinct_rows
from voltide.sources.store import default_store, save_and_reload, write_version
from voltide.sources.tables import read_table

KEYS = (*SERIES_KEYS, "date")


def training_table(spark: SparkSession, root: str) -> DataFrame:
    """Features and EWMA target of every series (incomplete rows dropped)."""
    return _training_features(distinct_rows(read_table(spark, root, "panel_history")))


def split_features(spark: SparkSession, root: str, train: float = 0.6, validation: float = 0.2) -> DataFrame:
    """The feature table with ``row_index`` and ``split`` per series."""
    return splits.chrono_split(training_table(spark, root), train, validation)


def train_rows(spark: SparkSession, root: str) -> DataFrame:
    return split_features(spark, root).where(F.col("split") == "train")


def chrono_split(spark: SparkSession, root: str, train: float = 0.6, validation: float = 0.2,
                 store: str | None = None) -> DataFrame:
    """Train / validation / test labels by time; the table is written
    partitioned by split."""
    labelled = split_features(spark, root, train, validation).select(*KEYS, "row_index", "split")
    return save_and_reload(labelled, store or default_store(spark), "splits", partition_by=["split"])


def forecast_target_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each row's features paired with the next row's volatility in its split."""
    paired = splits.next_in_split(split_features(spark, root))
    return paired.select(*KEYS, "split", TARGET, "target_date", "target_next")


def time_series_folds(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Expanding-window folds over the training rows of each series."""
    return splits.time_series_folds(train_rows(spark, root), k).select(*KEYS, "fold", "role")


def windows(spark: SparkSession, root: str, window: int = 20) -> DataFrame:
    """Look-back windows of the feature table, with the split of each row."""
    w = splits.look_back_windows(split_features(spark, root), FEATURES, window)
    return w.where(F.col("x").isNotNull())


def sequence_windows(spark: SparkSession, root: str, window: int = 20) -> DataFrame:
    """``window`` feature rows before each row, labelled with its volatility."""
    return windows(spark, root, window).select(*KEYS, "x", F.col(TARGET).alias("y"))


def multi_horizon_windows(spark: SparkSession, root: str, window: int = 20, horizon: int = 1) -> DataFrame:
    """Look-back windows labelled with this and the next ``horizon - 1`` volatilities."""
    t = splits.look_back_windows(training_table(spark, root), FEATURES, window)
    t = splits.horizon_labels(t, TARGET, horizon)
    return t.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select(*KEYS, "x", "y")


def mask_sequence_cells(spark: SparkSession, root: str, ratio: float = 0.2, seed: int = 42,
                        window: int = 20) -> DataFrame:
    """Hide a fixed share of each window's cells, reporting which ones."""
    masked = splits.mask_cells(sequence_windows(spark, root, window), ratio, seed)
    return masked.select(*KEYS, "x", "masked", "y")


NOISE_LEVELS = (0.0, 0.02, 0.05, 0.1)


def noise_augmentation(spark: SparkSession, root: str, levels: tuple[float, ...] = NOISE_LEVELS,
                       seed: int = 42) -> DataFrame:
    """Training rows repeated per noise level with seeded Gaussian noise."""
    noisy = splits.add_noise(train_rows(spark, root), FEATURES, levels, seed)
    return noisy.select(*KEYS, "level", *[F.col(c).cast("double").alias(c) for c in FEATURES], TARGET)


def fitted_scaler(spark: SparkSession, root: str) -> Scaler:
    """Scaler of features and target fitted on the training rows."""
    return fit_scaler(train_rows(spark, root), FEATURE_TABLE_NUMERIC)


def standard_scaling(spark: SparkSession, root: str) -> DataFrame:
    """All splits standardised with the training statistics."""
    scaler = fitted_scaler(spark, root)
    return scaler.transform(split_features(spark, root)).select(*KEYS, "split", *FEATURE_TABLE_NUMERIC)


def scaler_statistics(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The fitted scaler as a table; it is stored with the model artifacts."""
    scaler = fitted_scaler(spark, root)
    table = spark.createDataFrame(scaler.to_rows(), "column_name string, mean double, scale double, n bigint")
    write_version(table.coalesce(1), store or default_store(spark), "artifacts/scaler", fmt="json")
    return table


def mean_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Validation and test rows predicted by the training mean of the target."""
    s = split_features(spark, root)
    mean = s.where(F.col("split") == "train").agg(F.avg(TARGET)).first()[0]
    return s.where(F.col("split") != "train").select(
        *KEYS, "split", TARGET, F.lit(mean).cast("double").alias("prediction"))
