"""Trials that compare model inputs or targets under one and the same search.

The model is a ridge regression whose penalty is chosen on blocks of later
train rows.  It needs the blocks' sums and cross-products only, so one pass
over the rows serves every penalty, block and set of inputs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltide.operators import models as M
from voltide.operators import splits
from voltide.operators.features import FEATURES, TARGET
from voltide.operators.scaling import fit_scaler
from voltide.operators.series import SERIES_KEYS
from voltide.plans import models, panel, training
from voltide.session import cached

KEYS = (*SERIES_KEYS, "date")
TIME_BLOCKS = 5


def _in_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` with ``block``: 1 to 5 in time order for each series' train rows, 0 for all others."""
    order = Window.partitionBy(*SERIES_KEYS, "split").orderBy("date")
    return rows.withColumn("block", F.when(F.col("split") == "train", F.ntile(TIME_BLOCKS).over(order)).otherwise(0))


def _train_blocks(rows: DataFrame, inputs: list[str], label: str) -> list[M.Moments]:
    found = M.moments(rows.where("block > 0"), inputs, label, group="block")
    return [found[b] for b in sorted(found)]


def _validation_errors(rows: DataFrame, label: str, predictions: list[Column]) -> list[dict]:
    """``n``, ``rmse``, ``mae`` and ``r2`` of each prediction, from one pass over the validation rows."""
    actual = F.col(label)
    errors = [actual - p for p in predictions]
    r = rows.where("split = 'validation'").agg(
        F.count(F.lit(1)).alias("n"), F.var_pop(actual).alias("variance"),
        *[F.avg(e * e).alias(f"square{k}") for k, e in enumerate(errors)], *[F.avg(F.abs(e)).alias(f"mae{k}") for k, e in enumerate(errors)]).first()
    out = []
    for k in range(len(predictions)):
        square = r[f"square{k}"]
        out.append({"n": r["n"], "rmse": None if square is None else math.sqrt(square), "mae": r[f"mae{k}"],
                    "r2": 1 - square / r["variance"] if r["variance"] else None})
    return out


def feature_enrichment_trial(spark: SparkSession, root: str, k: int = 8, seed: int = 42) -> DataFrame:
    """Do market regimes and look-back embeddings, as further inputs, improve the nowcast?

    Every set of inputs is fitted on the same train rows by the same search
    and scored on the same validation rows.  Without train rows there are no
    errors to report.
    """
    _, regimes = models.panel_regimes(spark, root, k, seed)
    embedded = models.embedding_pca_features(spark, root)
    joined = (embedded.join(training.training_table(spark, root).select(*KEYS, *FEATURES, TARGET), list(KEYS))
              .join(regimes.select(*KEYS, "cluster"), list(KEYS), "left"))
    context = [f"emb_{i}" for i in range(6)]
    indicators = [f"regime_{i}" for i in range(k)]
    wide = joined.withColumns({name: F.get("emb", F.lit(i)) for i, name in enumerate(context)} |
                              {name: F.coalesce((F.col("cluster") == i).cast("double"), F.lit(0.0)) for i, name in enumerate(indicators)})
    inputs = [*FEATURES, *indicators, *context]
    sets = {"base": list(FEATURES), "regime": [*FEATURES, *indicators], "context": [*FEATURES, *context], "all": inputs}
    with cached(_in_blocks(wide.select(*KEYS, "split", *inputs, TARGET))) as rows:
        scaled = fit_scaler(rows.where("block > 0"), inputs).transform(rows, inputs)
        blocks = _train_blocks(scaled, inputs, TARGET)
        train_rows = sum(b.n for b in blocks)
        if not train_rows:
            found = [{"n": rows.where("split = 'validation'").count(), "rmse": None, "mae": None, "r2": None}] * (len(sets) + 1)
        else:
            fits = [(names, *M.ridge_search([b.only([inputs.index(c) for c in names]) for b in blocks])) for names in sets.values()]
            mean = sum(b.sy for b in blocks) / train_rows
            found = _validation_errors(scaled, TARGET, [*[M.linear_prediction(b, w, names) for names, b, w in fits], F.lit(mean)])
    base, baseline = found[0]["rmse"], found[-1]["rmse"]
    return spark.createDataFrame(
        [(name, len(names), train_rows, r["n"], r["rmse"], r["mae"], r["r2"], baseline, 100 * (base - r["rmse"]) / base if base else None)
         for (name, names), r in zip(sets.items(), found)],
        "feature_set string, features int, train_rows bigint, n bigint, rmse double, mae double, r2 double, baseline_rmse double, gain_pct double")


def volatility_target_comparison(spark: SparkSession, root: str, horizons: tuple[int, ...] = (5, 21, 30)) -> DataFrame:
    """Which definition of volatility can be predicted best from the same features of the same rows?

    Only rows that have every target count; they are split by time anew.
    """
    forward = panel.forward_volatility(spark, root, horizons).groupBy(*KEYS).agg(
        *[F.max(F.when(F.col("n") == n, F.col("forward_vol"))).alias(f"forward_{n}") for n in horizons])
    targets = {"ewma_5": TARGET} | {f"forward_{n}": f"forward_{n}" for n in horizons}
    table = training.training_table(spark, root).select(*KEYS, *FEATURES, TARGET).join(forward, list(KEYS)).dropna(subset=list(targets.values()))
    out = []
    with cached(_in_blocks(splits.chrono_split(table))) as rows:
        scaled = fit_scaler(rows.where("block > 0"), FEATURES).transform(rows, FEATURES)
        for name, label in targets.items():
            blocks = _train_blocks(scaled, list(FEATURES), label)
            train_rows = sum(b.n for b in blocks)
            if not train_rows:
                out.append([name, 0, rows.where("split = 'validation'").count(), None, None, None, None])
                continue
            mean = sum(b.sy for b in blocks) / train_rows
            model, constant = _validation_errors(scaled, label, [M.linear_prediction(*M.ridge_search(blocks), FEATURES), F.lit(mean)])
            out.append([name, train_rows, model["n"], constant["rmse"], model["rmse"], model["mae"], model["r2"]])

    def place(r2: float | None) -> int:
        return 1 + sum(other[-1] is not None and (r2 is None or other[-1] > r2) for other in out)

    return spark.createDataFrame([(*r, place(r[-1])) for r in out],
                                 "target string, train_rows bigint, n bigint, baseline_rmse double, rmse double, mae double, r2 double, rank int")
