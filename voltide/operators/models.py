"""Model fitting on Spark.

Linear models are solved from sufficient statistics: one distributed
aggregation produces per-group sums and the ``k x k`` cross-product matrix,
and the small solve (least squares, or the lasso by coordinate descent) runs
on the driver.  Tree ensembles, Huber regression and k-means are MLlib
estimators.  Time-fold tuning fits every (candidate, fold) pair on its own
rows only, never scoring a fold on rows older than its training rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltide.session import few_partitions, packed


# --------------------------------------------------------------- linear models

@dataclass
class Moments:
    """Sums over rows: ``n``, ``sum x``, ``sum y``, ``sum y^2``, ``X'X``, ``X'y``."""

    n: int
    sx: np.ndarray
    sy: float
    syy: float
    xx: np.ndarray
    xy: np.ndarray

    def centred(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Centred Gram matrix, centred ``X'y``, feature means and mean of y."""
        mx = self.sx / self.n
        my = self.sy / self.n
        g = self.xx - self.n * np.outer(mx, mx)
        c = self.xy - self.n * mx * my
        return g, c, mx, my

    def __add__(self, other: "Moments") -> "Moments":
        """The sums over the rows of both."""
        return Moments(self.n + other.n, self.sx + other.sx, self.sy + other.sy, self.syy + other.syy,
                       self.xx + other.xx, self.xy + other.xy)

    def only(self, columns: Sequence[int]) -> "Moments":
        """The sums of some of the inputs."""
        at = np.array(columns)
        return Moments(self.n, self.sx[at], self.sy, self.syy, self.xx[np.ix_(at, at)], self.xy[at])

    def rmse(self, intercept: float, w: np.ndarray) -> float:
        """Error of a linear prediction on these rows, which need not be read again."""
        error = (self.syy - 2 * (intercept * self.sy + w @ self.xy)
                 + self.n * intercept ** 2 + 2 * intercept * (w @ self.sx) + w @ self.xx @ w)
        return float(np.sqrt(max(error, 0.0) / self.n))


def moment_exprs(features: Sequence[str], label: str) -> list[Column]:
    k = len(features)
    x = [F.col(c).cast("double") for c in features]
    y = F.col(label).cast("double")
    exprs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    exprs += [F.sum(x[i]).alias(f"sx{i}") for i in range(k)]
    exprs += [F.sum(x[i] * y).alias(f"xy{i}") for i in range(k)]
    exprs += [F.sum(x[i] * x[j]).alias(f"xx{i}_{j}") for i in range(k) for j in range(i, k)]
    return exprs


def _moments_from_row(r, k: int) -> Moments:
    xx = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            xx[i, j] = xx[j, i] = r[f"xx{i}_{j}"] or 0.0
    return Moments(int(r["n"]), np.array([r[f"sx{i}"] or 0.0 for i in range(k)]), r["sy"] or 0.0,
                   r["syy"] or 0.0, xx, np.array([r[f"xy{i}"] or 0.0 for i in range(k)]))


def moments(df: DataFrame, features: Sequence[str], label: str, group: str | None = None) -> dict:
    """Sufficient statistics over rows with all inputs present, overall
    (key ``None``) or per value of ``group``, from one aggregation."""
    rows = df.dropna(subset=[*features, label])
    k = len(features)
    if group is None:
        return {None: _moments_from_row(rows.agg(*moment_exprs(features, label)).first(), k)}
    out = {}
    for r in rows.groupBy(group).agg(*moment_exprs(features, label)).collect():
        out[r[group]] = _moments_from_row(r, k)
    return out


def ols(m: Moments) -> tuple[float, np.ndarray] | None:
    """Least squares with intercept; ``None`` when the features are collinear."""
    if m.n == 0:
        return None
    g, c, mx, my = m.centred()
    if np.linalg.matrix_rank(g) < len(c):
        return None
    w = np.linalg.solve(g, c)
    return float(my - mx @ w), w


def least_squares(m: Moments) -> tuple[float, np.ndarray]:
    """Least squares with intercept; of collinear features' solutions, the one with the smallest standardised weights."""
    g, c, mx, my = m.centred()
    scale = np.sqrt(np.diag(g))
    scale[scale == 0] = 1.0
    w = np.linalg.lstsq(g / np.outer(scale, scale), c / scale, rcond=1e-10)[0] / scale
    return float(my - mx @ w), w


def ridge(m: Moments, penalty: float) -> tuple[float, np.ndarray]:
    """Least squares with the squared weights of the standardised inputs penalised by ``penalty`` for each row."""
    g, c, mx, my = m.centred()
    scale = np.sqrt(np.maximum(np.diag(g), 0) / m.n)
    scale[scale < 1e-9] = 1.0
    w = np.linalg.solve(g / np.outer(scale, scale) / m.n + penalty * np.eye(len(c)), c / scale / m.n) / scale
    return float(my - mx @ w), w


RIDGE_PENALTIES = tuple(10.0 ** e for e in range(-6, 3))


def ridge_search(blocks: Sequence[Moments], penalties: Sequence[float] = RIDGE_PENALTIES) -> tuple[float, np.ndarray]:
    """Ridge weights over all ``blocks``, which follow each other in time.

    Each penalty is judged by its errors on every block after the first, when
    fitted on the blocks before it.  All of it follows from the blocks' sums.
    """
    known, errors = blocks[0], np.zeros(len(penalties))
    for later in blocks[1:]:
        errors += [later.rmse(*ridge(known, p)) for p in penalties]
        known = known + later
    return ridge(known, penalties[int(np.argmin(errors))])


def lasso(m: Moments, alpha: float, tol: float = 1e-13, max_sweeps: int = 100_000) -> tuple[float, np.ndarray]:
    """Minimise ``(1/2n) sum (y - b - w.x)^2 + alpha |w|_1`` by cyclic
    coordinate descent on the centred Gram matrix (intercept unpenalised)."""
    g, c, mx, my = m.centred()
    n = m.n
    k = len(c)
    w = np.zeros(k)
    diag = np.diag(g) / n
    for _ in range(max_sweeps):
        biggest = 0.0
        for j in range(k):
            if diag[j] <= 0:
                continue
            rho = (c[j] - g[j] @ w + g[j, j] * w[j]) / n
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / diag[j]
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest <= tol * max(1.0, np.max(np.abs(w))):
            break
    return float(my - mx @ w), w


def linear_prediction(intercept: float, coefs: Sequence[float], features: Sequence[str]) -> Column:
    expr = F.lit(float(intercept))
    for w, c in zip(coefs, features):
        expr = expr + F.lit(float(w)) * F.col(c).cast("double")
    return expr


LASSO_ALPHAS = tuple(10 ** (-3 + 4 * j / 9) for j in range(10))


# ------------------------------------------------------------------ MLlib glue

def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Add the MLlib feature vector (only at the MLlib edge)."""
    cast = df.withColumns({c: F.col(c).cast("double") for c in features})
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="skip").transform(cast)


def score_columns(actual: str, predicted: str) -> list[Column]:
    err = F.col(actual) - F.col(predicted)
    return [F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
            F.when(F.var_pop(actual) > 0, F.lit(1.0) - F.avg(err * err) / F.var_pop(actual)).alias("r2")]


@contextmanager
def fold_rows(data: DataFrame, folds: DataFrame, label: str = "label", keys: Sequence[str] = ("venue", "symbol", "date")):
    """The model inputs of ``data`` with each ``fold`` and ``role`` that ``folds`` gives them, kept in memory for any number of searches."""
    with packed(data.join(folds, list(keys)).select("fold", "role", "features", label)) as rows:
        yield rows


def search_folds(rows: DataFrame, make: Callable[[dict], Estimator], candidates: Sequence[dict], label: str = "label",
                 parallelism: int = 8) -> list[dict]:
    """Score every candidate on every fold of :func:`fold_rows`.

    Each (candidate, fold) fit sees only its fold's training rows and is
    scored on its test rows.  Fits run concurrently as separate Spark jobs.
    Returns one dict per (candidate, fold) with ``rmse``, ``mae``, ``r2`` and
    ``n``.
    """
    sizes = {r["fold"]: r["n"] for r in rows.groupBy("fold").agg(F.count_if(F.col("role") == "train").alias("n")).collect()}
    cores = rows.sparkSession.sparkContext.defaultParallelism

    def run(task):
        ci, fold = task
        train = rows.where((F.col("fold") == fold) & (F.col("role") == "train")).coalesce(few_partitions(sizes[fold], cores))
        test = rows.where((F.col("fold") == fold) & (F.col("role") == "test"))
        model = make(candidates[ci]).fit(train)
        s = model.transform(test).agg(*score_columns(label, "prediction")).first()
        return {"candidate": ci, "params": candidates[ci], "fold": fold, "n": s["n"], "rmse": s["rmse"],
                "mae": s["mae"], "r2": s["r2"]}

    tasks = [(ci, f) for ci in range(len(candidates)) for f in sorted(sizes)]
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(run, tasks))


def time_fold_search(
    data: DataFrame,
    folds: DataFrame,
    make: Callable[[dict], Estimator],
    candidates: Sequence[dict],
    label: str = "label",
    keys: Sequence[str] = ("venue", "symbol", "date"),
    parallelism: int = 8,
) -> list[dict]:
    """Score every candidate on every expanding time fold, as :func:`search_folds` does.

    ``folds`` holds ``(keys, fold, role)``.
    """
    with fold_rows(data, folds, label, keys) as rows:
        return search_folds(rows, make, candidates, label, parallelism)


def best_candidate(trials: Sequence[dict]) -> int:
    """Candidate with the lowest mean fold RMSE (ties to the earlier one)."""
    by: dict[int, list[float]] = {}
    for t in trials:
        by.setdefault(t["candidate"], []).append(t["rmse"] if t["rmse"] is not None else float("inf"))
    return min(by, key=lambda c: (float(np.mean(by[c])), c))


def params_json(params: dict) -> str:
    return json.dumps(params, sort_keys=True)
