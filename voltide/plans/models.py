"""Model jobs: linear baselines, regimes, principal components, tree
ensembles, distributional forecasts, tuning and refits.

Models are pooled across series and trained on the standardised feature
table; scores are reported in volatility units unless stated otherwise.
"""

from __future__ import annotations

import json
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.regression import (GBTRegressionModel, GBTRegressor, LinearRegression, LinearRegressionModel,
                                   RandomForestRegressor)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltide.functions.normal import Z95
from voltide.operators import evaluation as ev
from voltide.operators import models as M
from voltide.operators import regimes as R
from voltide.operators import splits
from voltide.operators.features import FEATURE_TABLE_NUMERIC, FEATURES, TARGET
from voltide.operators.features import training_features as _training_features
from voltide.operators.natural_boosting import boost_normal
from voltide.operators.scaling import Scaler, fit_scaler
from voltide.operators.series import SERIES_KEYS, distinct_rows, series_window
from voltide.plans import training
from voltide.sources.artifacts import latest_artifact, latest_release, load_metadata, publish_release, save_artifact
from voltide.sources.store import default_store
from voltide.sources.tables import read_table
from voltide.session import ROWS_PER_PARTITION, cached, materialize, packed

KEYS = (*SERIES_KEYS, "date")
REPORT_SCHEMA = "model string, stage string, params string, n bigint, rmse double, mae double, r2 double"


def _store(spark: SparkSession, store: str | None) -> str:
    return store or default_store(spark)


def scaled_table(spark: SparkSession, root: str, keep: DataFrame | None = None):
    """Standardised feature table with split, and the fitted scaler (fitted
    on the train rows of ``keep`` when a cached split table is given)."""
    split = keep if keep is not None else training.split_features(spark, root)
    scaler = fit_scaler(split.where(F.col("split") == "train"), FEATURE_TABLE_NUMERIC)
    return scaler.transform(split), scaler


# ------------------------------------------------------------ linear models

def linear_least_squares(spark: SparkSession, root: str) -> DataFrame:
    """OLS of the standardised target on the standardised features (train rows)."""
    with cached(training.split_features(spark, root)) as split:
        data, _ = scaled_table(spark, root, split)
        m = M.moments(data.where(F.col("split") == "train"), FEATURES, TARGET)[None]
    fit = M.ols(m)
    terms = ["intercept", *FEATURES]
    coefs = [None] * len(terms) if fit is None else [fit[0], *map(float, fit[1])]
    return spark.createDataFrame(list(zip(terms, coefs)), "term string, coef double")


def huber_regression(spark: SparkSession, root: str, epsilon: float = 1.35, alpha: float = 1e-4) -> DataFrame:
    """Huber regression with a jointly fitted scale (MLlib, L-BFGS).

    MLlib minimises ``(1/2n) sum(s + H(r/s) s) + (lambda/2)|w|^2``; with
    ``lambda = alpha / n`` this is the same problem as
    ``sum(s + H(r/s) s) + alpha |w|^2``.
    """
    data, _ = scaled_table(spark, root)
    train = M.assemble(data.where(F.col("split") == "train"), FEATURES).persist()
    n = train.count()
    lr = LinearRegression(featuresCol="features", labelCol=TARGET, loss="huber", epsilon=epsilon,
                          regParam=alpha / max(n, 1), elasticNetParam=0.0, standardization=False,
                          fitIntercept=True, maxIter=2000, tol=1e-12)
    model = lr.fit(train)
    train.unpersist()
    rows = [("intercept", float(model.intercept)), ("scale", float(model.scale))]
    rows += [(c, float(w)) for c, w in zip(FEATURES, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, coef double")


def _score_linear(rows: DataFrame, fits: list[tuple[float, float, np.ndarray]]) -> list[tuple[int, float, float]]:
    """``(n, rmse, r2)`` of each ``(alpha, b, w)`` on ``rows`` in one pass."""
    y = F.col(TARGET)
    exprs = [F.count(F.lit(1)).alias("n"), (F.var_pop(TARGET) * F.count(F.lit(1))).alias("sst")]
    for i, (_, b, w) in enumerate(fits):
        err = y - M.linear_prediction(b, w, FEATURES)
        exprs.append(F.sum(err * err).alias(f"sse{i}"))
    r = rows.agg(*exprs).first()
    out = []
    for i in range(len(fits)):
        n, sse, sst = r["n"], r[f"sse{i}"], r["sst"]
        rmse = float(np.sqrt(sse / n)) if n else None
        r2 = float(1 - sse / sst) if n and sst else None
        out.append((n, rmse, r2))
    return out


def lasso_path(spark: SparkSession, root: str, alphas: tuple[float, ...] = M.LASSO_ALPHAS) -> DataFrame:
    """Lasso coefficients over ten penalties, each scored on validation rows."""
    with cached(training.split_features(spark, root)) as split:
        data, _ = scaled_table(spark, root, split)
        m = M.moments(data.where(F.col("split") == "train"), FEATURES, TARGET)[None]
        fits = [(a, *M.lasso(m, a)) for a in alphas]
        scores = _score_linear(data.where(F.col("split") == "validation"), fits)
    best = min(range(len(fits)), key=lambda i: (scores[i][1] if scores[i][1] is not None else np.inf,
                                                -(scores[i][2] if scores[i][2] is not None else -np.inf)))
    rows = []
    for i, (a, b, w) in enumerate(fits):
        for term, coef in zip(["intercept", *FEATURES], [b, *w]):
            rows.append((float(a), term, float(coef), scores[i][1], scores[i][2], i == best))
    return spark.createDataFrame(
        rows, "alpha double, term string, coef double, val_rmse double, val_r2 double, best boolean")


def lasso_fold_trials(spark: SparkSession, root: str, alphas: tuple[float, ...] = M.LASSO_ALPHAS, k: int = 4):
    """Per (alpha, fold) scores of the lasso on expanding time folds.

    Fold training statistics come from one grouped aggregation and all
    candidates are scored on all test blocks in one more pass.  Returns the
    trial rows, the chosen alpha and the train moments.
    """
    split = training.split_features(spark, root).persist()
    data, _ = scaled_table(spark, root, split)
    train = data.where(F.col("split") == "train")
    folds = splits.time_series_folds(train, k)
    per_fold = M.moments(folds.where(F.col("role") == "train"), FEATURES, TARGET, group="fold")
    fits = {(a, f): M.lasso(m, a) for f, m in per_fold.items() for a in alphas}
    test = folds.where(F.col("role") == "test")
    y = F.col(TARGET)
    exprs = [F.count(F.lit(1)).alias("n"), (F.var_pop(TARGET) * F.count(F.lit(1))).alias("sst")]
    for i, a in enumerate(alphas):
        pred = None
        for f in per_fold:
            b, w = fits[(a, f)]
            pred = (F.when(F.col("fold") == f, M.linear_prediction(b, w, FEATURES)) if pred is None
                    else pred.when(F.col("fold") == f, M.linear_prediction(b, w, FEATURES)))
        err = y - pred
        exprs += [F.sum(err * err).alias(f"sse{i}"), F.sum(F.abs(err)).alias(f"sae{i}")]
    trials = []
    for r in test.groupBy("fold").agg(*exprs).collect():
        n, sst = r["n"], r["sst"]
        for i, a in enumerate(alphas):
            trials.append({"alpha": float(a), "fold": int(r["fold"]), "rmse": float(np.sqrt(r[f"sse{i}"] / n)),
                           "mae": float(r[f"sae{i}"] / n), "r2": float(1 - r[f"sse{i}"] / sst) if sst else None})
    means = {}
    for a in alphas:
        rs = [t for t in trials if t["alpha"] == float(a)]
        means[float(a)] = (float(np.mean([t["rmse"] for t in rs])), float(np.mean([t["mae"] for t in rs])),
                           float(np.mean([t["r2"] for t in rs if t["r2"] is not None])) if rs else None)
    chosen = min(means, key=lambda a: (means[a][0], a))
    for a, (rm, ma, r2) in means.items():
        trials.append({"alpha": a, "fold": -1, "rmse": rm, "mae": ma, "r2": r2})
    train_moments = M.moments(train, FEATURES, TARGET)[None]
    split.unpersist()
    return trials, chosen, train_moments


def time_fold_grid_search(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Lasso penalties scored on expanding time folds; the best is refit on
    all training rows and saved."""
    trials, chosen, train_m = lasso_fold_trials(spark, root)
    b, w = M.lasso(train_m, chosen)
    save_artifact(spark, _store(spark, store), "lasso_nowcast",
                  {"feature_names": list(FEATURES), "alpha": chosen, "intercept": b, "coef": list(map(float, w)),
                   "target": TARGET, "scaled": True})
    rows = [(t["alpha"], t["fold"], t["rmse"], t["mae"], t["r2"], t["alpha"] == chosen) for t in trials]
    return spark.createDataFrame(rows, "alpha double, fold int, rmse double, mae double, r2 double, chosen boolean")


def cv_summary(spark: SparkSession, root: str) -> DataFrame:
    """Fold error summary per penalty and the gain over the chosen one."""
    trials, chosen, _ = lasso_fold_trials(spark, root)
    rows = [(t["alpha"], t["fold"], t["rmse"], t["alpha"] == chosen) for t in trials if t["fold"] >= 0]
    df = spark.createDataFrame(rows, "alpha double, fold int, rmse double, chosen boolean")
    return ev.summarize_folds(df, "alpha", "rmse", "chosen")


# ------------------------------------------------------------------ regimes

def panel_regimes(spark: SparkSession, root: str, k: int = 8, seed: int = 42, store: str | None = None) -> tuple[R.Regimes, DataFrame]:
    """The regimes of the stored panel, and its rows with their regime.

    A fit is saved under its settings and a fingerprint of the rows, and used
    again only for the same settings and rows.
    """
    store = _store(spark, store)
    rows = R.regime_rows(distinct_rows(read_table(spark, root, "panel_history")))
    n, total = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*KEYS, *R.REGIME_COLUMNS).cast("decimal(38,0)"))).first()
    name = f"regimes/k{k}-seed{seed}-rows{n}-{total}"
    path = latest_artifact(spark, store, name)
    if path is None:
        regimes, _ = R.fit_regimes(rows, fit_scaler(rows, R.REGIME_COLUMNS), k, seed)
        path = save_artifact(spark, store, name, json.loads(regimes.to_json()))
    regimes = R.Regimes.from_json(json.dumps(load_metadata(spark, path)))
    return regimes, regimes.assign(rows)


def regime_kmeans(spark: SparkSession, root: str, k: int = 8, seed: int = 42, store: str | None = None) -> DataFrame:
    """Eight market regimes over the standardised panel; the scaler and
    centroids are saved with feature names and fit time."""
    return panel_regimes(spark, root, k, seed, store)[1].select(*KEYS, "cluster")


def regime_profile(spark: SparkSession, root: str, k: int = 8, seed: int = 42) -> DataFrame:
    """Members and mean standardised values of each regime."""
    _, assigned = panel_regimes(spark, root, k, seed)
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("rows"), *[F.avg(f"z_{c}").alias(c) for c in R.REGIME_COLUMNS])


def regime_transition_matrix(spark: SparkSession, root: str, k: int = 8, seed: int = 42) -> DataFrame:
    """How often each regime is followed by each other one, per series.

    A row is followed by the series' next stored row.  Every series has all
    ``k * k`` pairs; ``share`` is NULL for a regime that nothing follows.
    """
    _, assigned = panel_regimes(spark, root, k, seed)
    series = ["venue", "symbol"]
    pair = [*series, "from_cluster", "to_cluster"]
    moves = assigned.select(*series, F.col("cluster").alias("from_cluster"),
                            F.lead("cluster").over(series_window()).alias("to_cluster"))
    regimes = F.sequence(F.lit(0), F.lit(k - 1))
    pairs = (moves.select(*series).distinct().withColumn("from_cluster", F.explode(regimes))
             .withColumn("to_cluster", F.explode(regimes)))
    days = pairs.join(moves.groupBy(*pair).agg(F.count(F.lit(1)).alias("days")), pair, "left").withColumn(
        "days", F.coalesce("days", F.lit(0).cast("long")))
    left = F.sum("days").over(Window.partitionBy(*series, "from_cluster"))
    return days.withColumn("share", F.try_divide("days", left))


def assign_regime(spark: SparkSession, root: str, k: int = 8, seed: int = 42) -> DataFrame:
    """Serving rows mapped to the nearest stored regime centroid."""
    from voltide.plans.panel import serving_features
    regimes, _ = panel_regimes(spark, root, k, seed)
    return regimes.assign(serving_features(spark, root)).select(*KEYS, "cluster", "distance")


def regime_elbow(spark: SparkSession, root: str, ks: tuple[int, ...] = tuple(range(2, 11)), seed: int = 42) -> DataFrame:
    """Within-cluster sum of squares for each number of regimes."""
    rows = R.regime_rows(distinct_rows(read_table(spark, root, "panel_history")))
    fits = R.centroids_by_k(rows, fit_scaler(rows, R.REGIME_COLUMNS), ks, seed)
    return spark.createDataFrame([(k, fit.cost) for k, fit in fits.items()], "k int, wcss double")


def regime_silhouette(spark: SparkSession, root: str, ks: tuple[int, ...] = tuple(range(2, 11)),
                      seed: int = 42, sample: int = R.SILHOUETTE_SAMPLE) -> DataFrame:
    """Mean Euclidean silhouette of the regime clustering for each number of regimes.

    ``sample`` rows are judged, each by its distances to all rows;
    ``standard_error`` tells how far the mean over all rows may be off.
    """
    rows = R.regime_rows(distinct_rows(read_table(spark, root, "panel_history")))
    with cached(rows) as rows:
        fits = R.centroids_by_k(rows, fit_scaler(rows, R.REGIME_COLUMNS), ks, seed)
        found = R.euclidean_silhouettes(rows, fits, KEYS, sample)
    return spark.createDataFrame([(k, *found[k]) for k in fits], "k int, silhouette double, standard_error double, sampled_rows bigint")


# ---------------------------------------------------------------------- PCA

def _pca(spark: SparkSession, root: str, share: float = 0.80):
    train = training.train_rows(spark, root)
    scaler = fit_scaler(train, FEATURES)
    cov, _, _ = R.covariance(scaler.transform(train, FEATURES), FEATURES)
    vals, vecs = R.principal_components(cov)
    ratio = vals / vals.sum()
    cum = np.cumsum(ratio)
    n_keep = int(np.argmax(cum >= share - 1e-12)) + 1 if np.any(cum >= share - 1e-12) else len(vals)
    return vals, vecs, ratio, cum, n_keep


def pca_components(spark: SparkSession, root: str, share: float = 0.80) -> DataFrame:
    """Loadings, explained variance and the components kept for ``share``."""
    _, vecs, ratio, cum, n_keep = _pca(spark, root, share)
    rows = [(i + 1, c, float(vecs[i][j]), float(ratio[i]), float(cum[i]), i < n_keep)
            for i in range(len(vecs)) for j, c in enumerate(FEATURES)]
    return spark.createDataFrame(rows, "component int, column_name string, loading double, variance_ratio double, "
                                       "cumulative double, kept boolean")


def top_loadings(spark: SparkSession, root: str, k: int = 3, share: float = 0.80) -> DataFrame:
    """The ``k`` features with the largest absolute loading per kept component."""
    comps = pca_components(spark, root, share).where("kept")
    w = Window.partitionBy("component").orderBy(F.abs("loading").desc(), F.col("column_name"))
    return comps.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k) \
        .select("component", "rank", "column_name", "loading")


def embedding_pca_features(spark: SparkSession, root: str, pool: str = "mean", components: int = 6,
                           window: int = 20) -> DataFrame:
    """Pool each look-back window, project onto components fitted on the
    training windows, and attach the projections to the row."""
    wins = training.windows(spark, root, window)
    width = len(FEATURES)
    if pool == "mean":
        def column_sum(j: int):
            return F.aggregate(F.col("x"), F.lit(0.0), lambda acc, r: acc + r[j])

        pooled = [column_sum(j) / F.size("x") for j in range(width)]
    elif pool == "last":
        pooled = [F.element_at(F.col("x"), -1)[j] for j in range(width)]
    else:
        raise ValueError(f"pool must be 'mean' or 'last', not {pool!r}")
    names = [f"p_{c}" for c in FEATURES]
    vecs = wins.select(*KEYS, "split", *[p.alias(n) for p, n in zip(pooled, names)])
    cov, mean, _ = R.covariance(vecs.where(F.col("split") == "train"), names)
    _, comps = R.principal_components(cov)
    return vecs.select(*KEYS, "split", R.projections(comps[:components], mean, names).alias("emb"))


# ------------------------------------------------------------ tree models

GBT_GRID = ({"maxDepth": 3, "maxIter": 25, "stepSize": 0.2, "subsamplingRate": 0.8},
            {"maxDepth": 5, "maxIter": 25, "stepSize": 0.2, "subsamplingRate": 0.8})
RF_GRID = ({"maxDepth": 4, "numTrees": 100, "featureSubsetStrategy": "3"},
           {"maxDepth": 8, "numTrees": 150, "featureSubsetStrategy": "7"})


# Per-task memory for tree node statistics: nine features need little, and a
# small budget keeps many concurrent tasks within an executor's heap.
TREE_MEMORY_MB = 32


def make_gbt(p: dict) -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol="label", seed=42, maxBins=64,
                        maxMemoryInMB=TREE_MEMORY_MB, **p)


def make_rf(p: dict) -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol="features", labelCol="label", seed=42, maxBins=64,
                                 maxMemoryInMB=TREE_MEMORY_MB, **p)


def _model_report(spark, root, name, make, grid, label_fn=None, parallelism=2) -> DataFrame:
    """Tune on time folds of the train rows, refit the best on all train
    rows, and score validation and test rows in volatility units."""
    data, scaler = scaled_table(spark, root)
    data = data.withColumn("label", F.col(TARGET) if label_fn is None else label_fn(F.col(TARGET)))
    with packed(M.assemble(data, FEATURES)) as vec:
        folds = splits.time_series_folds(vec.where(F.col("split") == "train").select(*KEYS), 4)
        trials = M.time_fold_search(vec, folds, make, list(grid), parallelism=parallelism)
        best = M.best_candidate(trials)
        rows = []
        for ci, p in enumerate(grid):
            ts = [t for t in trials if t["candidate"] == ci]
            rows.append((name, "cv", M.params_json(p), int(sum(t["n"] for t in ts)),
                         float(np.mean([t["rmse"] for t in ts])), float(np.mean([t["mae"] for t in ts])),
                         float(np.mean([t["r2"] for t in ts if t["r2"] is not None]))))
        model = make(grid[best]).fit(vec.where(F.col("split") == "train"))
        pred = model.transform(vec.where(F.col("split") != "train")).withColumn(
            "pred_vol", scaler.inverse(F.col("prediction"), TARGET)).withColumn(
            "actual", scaler.inverse(F.col(TARGET), TARGET))
        for r in pred.groupBy("split").agg(*M.score_columns("actual", "pred_vol")).collect():
            rows.append((name, r["split"], M.params_json(grid[best]), r["n"], r["rmse"], r["mae"], r["r2"]))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def random_forest_nowcast(spark: SparkSession, root: str) -> DataFrame:
    """Random forest for same-day volatility, tuned on time folds."""
    return _model_report(spark, root, "rf_nowcast", make_rf, RF_GRID)


def sequence_regressor(spark: SparkSession, root: str, window: int = 20) -> DataFrame:
    """Least squares on the previous ``window`` standardised feature rows,
    flattened into one vector (ridge-stabilised)."""
    from pyspark.ml.functions import array_to_vector
    data, scaler = scaled_table(spark, root)
    wins = splits.look_back_windows(data, FEATURES, window).where(F.col("x").isNotNull())
    vec = wins.withColumn("features", array_to_vector(F.flatten("x"))).withColumn("label", F.col(TARGET)).persist()
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=1e-3, elasticNetParam=0.0,
                             solver="normal").fit(vec.where(F.col("split") == "train"))
    pred = model.transform(vec).withColumn("pred_vol", scaler.inverse(F.col("prediction"), TARGET)) \
        .withColumn("actual", scaler.inverse(F.col(TARGET), TARGET))
    rows = [("sequence_linear", r["split"], json.dumps({"window": window}), r["n"], r["rmse"], r["mae"], r["r2"])
            for r in pred.groupBy("split").agg(*M.score_columns("actual", "pred_vol")).collect()]
    vec.unpersist()
    return spark.createDataFrame(rows, REPORT_SCHEMA)


# E[ln(chi-squared with 1 degree of freedom)] = digamma(1/2) + ln 2: the
# offset between the mean log squared residual and the log variance.
LOG_CHI2_1_MEAN = -1.2703628454614782


def distributional_forecast(spark: SparkSession, root: str, target: float = 0.95, max_rounds: int = 25) -> DataFrame:
    """Next-day volatility as ``N(mu, sigma)`` per validation and test row.

    Mean and deviation are boosted together on the train rows; the last fifth
    of each series' train rows decides when to stop.  The validation rows,
    which no tree has seen, set the general level of the deviation and then
    the interval factor.
    """
    pairs = splits.next_in_split(training.split_features(spark, root))
    columns = [*FEATURES, "target_next"]
    scaler = fit_scaler(pairs.where(F.col("split") == "train"), columns)
    place = F.percent_rank().over(Window.partitionBy(*SERIES_KEYS, "split").orderBy("date"))
    part = F.when(F.col("split") != "train", "later").when(place < 0.8, "learn").otherwise("watch")
    data = scaler.transform(pairs.withColumn("part", part), columns).withColumn("label", F.col("target_next"))
    vec = M.assemble(data, FEATURES).select(*KEYS, "split", "part", "target_date", "label", "features")
    with cached(vec) as vec:
        # Each round is a few jobs, so small tables must not be spread thin.
        boosted, _ = boost_normal(vec.coalesce(vec.count() // ROWS_PER_PARTITION + 1), max_rounds)
    actual, mu = (scaler.inverse(F.col(c), "target_next") for c in ("label", "mu"))
    later = boosted.where(F.col("part") == "later")
    error = (F.col("label") - F.col("mu")) * F.exp(-F.col("log_sigma"))
    level = later.where(F.col("split") == "validation").agg(F.sqrt(F.avg(error * error))).first()[0] or 1.0
    out = later.select(*KEYS, "split", "target_date", actual.alias("actual"), mu.alias("mu"),
                       (F.exp("log_sigma") * level * scaler.scale["target_next"]).alias("sigma"))
    cal = ev.calibrate_scale(out.where(F.col("split") == "validation").withColumn("_g", F.lit(1)), ["_g"], target=target,
                             steps=81, lo=0.5, hi=2.5).first()
    factor = float(cal["factor"]) if cal else 1.0
    half = F.lit(Z95 * factor) * F.col("sigma")
    result = materialize(out.withColumns({"factor": F.lit(factor), "low": F.col("mu") - half, "high": F.col("mu") + half}))
    boosted.unpersist()
    return result


# ----------------------------------------------------- scoring and retraining

def _named(name: str, root: str) -> str:
    """Artifacts fitted on different landed folders are kept apart."""
    return f"{name}-{zlib.crc32(root.encode()):08x}"


def regime_indicators(rows: DataFrame, regimes: R.Regimes) -> tuple[DataFrame, list[str]]:
    """``rows`` with one 0 / 1 column per regime, as the number of a regime has no order."""
    names = [f"regime_{i}" for i in range(len(regimes.centroids))]
    assigned = regimes.assign(rows).withColumns({n: (F.col("cluster") == i).cast("double") for i, n in enumerate(names)})
    return assigned.select(*rows.columns, *names), names


def _save_volatility_model(spark: SparkSession, store: str, root: str, kind: str, rows: DataFrame, inputs: list[str],
                           scaler, params: dict) -> list[tuple[str, str, int]]:
    """Fit and save the mean model on all rows, and a scale model on the errors that a model of the earlier rows makes later."""
    with packed(M.assemble(rows, inputs)) as vec:
        later = make_gbt(params).fit(vec.where(F.col("split") == "train")).transform(vec.where(F.col("split") != "train"))
        errors = later.withColumn("log_r2", F.ln(F.greatest((F.col("prediction") - F.col("label")) ** 2, F.lit(1e-12)))).drop("prediction")
        scale = LinearRegression(featuresCol="features", labelCol="log_r2", regParam=1e-2, elasticNetParam=0.0, solver="normal").fit(errors)
        mean = make_gbt(params).fit(vec)
        meta = {"feature_names": inputs, "params": params, "target": TARGET, "shifted": kind == "forecast",
                "scaler": json.loads(scaler.to_json())}
        n = vec.count()
        return [(f"{part}_{kind}", save_artifact(spark, store, _named(f"{part}_{kind}", root), meta, model), n)
                for part, model in (("gbt", mean), ("scale", scale))]


def boosting_settings(spark: SparkSession, root: str, store: str | None = None) -> dict:
    """The settings of the saved champion if it is a boosted model, else the first of the grid."""
    path = latest_artifact(spark, _store(spark, store), _named("champion", root))
    champion = load_metadata(spark, path) if path else {}
    return champion["params"] if champion.get("model") == "boosted" else GBT_GRID[0]


def monthly_retraining(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Refresh the panel, refit regimes, nowcast, forecast and their scale
    models on all its rows with the stored settings, and publish them as one
    release; returns one row per part."""
    from voltide.plans.market import panel_refresh_upsert
    store = _store(spark, store)
    panel = panel_refresh_upsert(spark, root, store=store)
    rows = R.regime_rows(panel)
    regimes, _ = R.fit_regimes(rows, fit_scaler(rows, R.REGIME_COLUMNS))
    out = [("regimes", save_artifact(spark, store, _named("regimes", root), json.loads(regimes.to_json())), panel.count())]
    marked, names = regime_indicators(rows, regimes)
    feats = splits.chrono_split(_training_features(panel)).join(marked.select(*KEYS, *names), [*KEYS], "left").fillna(0.0, subset=names)
    inputs, params = [*FEATURES, *names], boosting_settings(spark, root, store)
    with cached(feats) as feats:
        scaler = fit_scaler(feats, FEATURE_TABLE_NUMERIC)
        now = scaler.transform(feats).withColumn("label", F.col(TARGET))
        nxt = F.lead(TARGET).over(Window.partitionBy(*SERIES_KEYS).orderBy("date"))
        ahead = scaler.transform(feats).withColumn("label", nxt).where(F.col("label").isNotNull())
        with ThreadPoolExecutor(2) as pool:
            for saved in pool.map(lambda of: _save_volatility_model(spark, store, root, *of, inputs, scaler, params),
                                  (("nowcast", now), ("forecast", ahead))):
                out += saved
    publish_release(spark, store, _named("volatility", root), {part: path for part, path, _ in out}, params=params)
    return spark.createDataFrame(out, "artifact string, path string, rows bigint")


def latest_feature_rows(requests: DataFrame, features: DataFrame, values: tuple[str, ...]) -> DataFrame:
    """Each request with the newest feature row of its series dated on or before its day (``panel_date``), or nulls.

    Only distinct days are put in order within a series, so a series that is
    asked for very often costs no more than its calendar.
    """
    days = requests.select(*SERIES_KEYS, F.col("as_of_date").alias("day")).distinct()
    row = F.struct(F.col("date").alias("panel_date"), *values)
    placed = features.select(*SERIES_KEYS, F.col("date").alias("day"), row.alias("row"))
    placed = placed.unionByName(days, allowMissingColumns=True)
    order = Window.partitionBy(*SERIES_KEYS).orderBy("day", F.col("row").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = (placed.withColumn("latest", F.last("row", ignorenulls=True).over(order)).where(F.col("row").isNull())
             .select(*SERIES_KEYS, F.col("day").alias("as_of_date"), "latest.*"))
    return requests.join(found, [*SERIES_KEYS, "as_of_date"], "left")


def batch_volatility_scoring(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Same-day and next-day volatility with a 95% interval for every accepted request.

    All models come from the newest release, so none meets regimes other than
    those it was trained with; one is made first if there is none.  A request is scored on its series' newest panel row
    on or before its day.  Where there is none, ``reason`` says so and the
    prediction is null.
    """
    from voltide.operators.features import SERVING_COLUMNS
    from voltide.operators.features import serving_features as _serving
    from voltide.sources import feeds
    store = _store(spark, store)
    if latest_release(spark, store, _named("volatility", root)) is None:
        monthly_retraining(spark, root, store)
    parts = latest_release(spark, store, _named("volatility", root))["parts"]
    regimes = R.Regimes.from_json(json.dumps(load_metadata(spark, parts["regimes"])))
    requests = feeds.accepted_requests(read_table(spark, root, "score_requests"))
    features = _serving(distinct_rows(read_table(spark, root, "panel_history")))
    rows = latest_feature_rows(requests, features, SERVING_COLUMNS)
    known, unknown = rows.where(F.col("panel_date").isNotNull()), rows.where(F.col("panel_date").isNull())
    columns = ["request_id", "venue", "symbol", "as_of_date", "kind", "volatility", "low", "high", "panel_date", "reason"]
    out = None
    for kind in ("nowcast", "forecast"):
        mean_path, scale_path = parts[f"gbt_{kind}"], parts[f"scale_{kind}"]
        meta = load_metadata(spark, mean_path)
        scaler = Scaler.from_json(json.dumps(meta["scaler"]))
        marked, _ = regime_indicators(known, regimes)
        vec = M.assemble(scaler.transform(marked, FEATURES), meta["feature_names"])
        mean = GBTRegressionModel.load(f"{mean_path}/model").transform(vec).withColumnRenamed("prediction", "mean")
        both = LinearRegressionModel.load(f"{scale_path}/model").transform(mean)
        half = Z95 * scaler.scale[TARGET] * F.sqrt(F.exp(F.col("prediction") - F.lit(LOG_CHI2_1_MEAN)))
        volatility = scaler.inverse(F.col("mean"), TARGET)
        scored = both.withColumns({"kind": F.lit(kind), "volatility": volatility, "low": volatility - half, "high": volatility + half,
                                   "reason": F.lit(None).cast("string")}).select(*columns)
        missing = unknown.withColumns({"kind": F.lit(kind), **{c: F.lit(None).cast("double") for c in ("volatility", "low", "high")},
                                       "reason": F.lit("no_panel_row")}).select(*columns)
        part = scored.unionByName(missing)
        out = part if out is None else out.unionByName(part)
    return out
