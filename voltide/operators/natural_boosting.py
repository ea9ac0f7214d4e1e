"""Boosting of a whole normal distribution.

Each round moves the mean and the log deviation of every row along the
natural gradient of its log-likelihood, as two small trees predict it.  The
distribution travels with the rows, so rows that take no part in fitting get
theirs on the way.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths of a full step that are tried each round.
STEPS = (4.0, 2.0, 1.0, 0.5, 0.25)
#: Rounds after which the rows' history is cut by a checkpoint.
CHECKPOINT_ROUNDS = 10


def negative_log_likelihood(label: Column, mu: Column, log_sigma: Column) -> Column:
    z = (label - mu) * F.exp(-log_sigma)
    return z * z / 2 + log_sigma + 0.5 * math.log(2 * math.pi)


def boost_normal(rows: DataFrame, max_rounds: int = 25, patience: int = 5, rate: float = 0.4, depth: int = 2,
                 seed: int = 42) -> tuple[DataFrame, list[float]]:
    """``rows`` with ``mu`` and ``log_sigma``, and the watched loss after each round.

    ``rows`` needs ``features``, ``label`` and ``part``: trees are fitted on
    the rows of part ``learn``.  The distribution returned is that of the
    round with the lowest loss on part ``watch``; boosting ends ``patience``
    rounds after it.  The result is kept in memory until it is unpersisted.
    """
    learn, watch = F.col("part") == "learn", F.col("part") == "watch"
    label, mu, log_sigma = F.col("label"), F.col("now_mu"), F.col("now_log_sigma")
    start = rows.where(learn).agg(F.avg("label"), F.stddev_pop("label")).first()
    if start[0] is None:
        raise ValueError("there is no row to learn from")
    first = [F.lit(float(start[0])), F.lit(math.log(max(start[1], 1e-6)))]
    state = rows.withColumns(dict(zip(("now_mu", "now_log_sigma", "mu", "log_sigma"), first * 2))).persist(StorageLevel.MEMORY_AND_DISK)
    best, best_round, losses = state.where(watch).agg(F.avg(negative_log_likelihood(label, mu, log_sigma))).first()[0], -1, []
    best = math.inf if best is None else best
    z = (label - mu) * F.exp(-log_sigma)
    gradients = {"mu_step": mu - label, "sigma_step": (1 - z * z) / 2}  # by the name of the column that predicts it
    for number in range(max_rounds):
        targets = state.where(learn).select("features", *[g.alias(f"true_{name}") for name, g in gradients.items()])

        def fit(name: str):
            return DecisionTreeRegressor(featuresCol="features", labelCol=f"true_{name}", predictionCol=name, maxDepth=depth, maxBins=64,
                                         minInstancesPerNode=20, seed=seed + number).fit(targets)

        with ThreadPoolExecutor(2) as pool:
            trees = list(pool.map(fit, gradients))
        moved = state
        for tree in trees:
            moved = tree.transform(moved)

        def loss(step: float) -> Column:
            return negative_log_likelihood(label, mu - step * F.col("mu_step"), log_sigma - step * F.col("sigma_step"))

        tried = moved.agg(*[F.avg(F.when(learn, loss(s))) for s in STEPS], *[F.avg(F.when(watch, loss(s * rate))) for s in STEPS]).first()
        chosen = min(range(len(STEPS)), key=lambda k: tried[k])
        # Without rows to watch, the latest round counts as the best.
        losses.append(tried[len(STEPS) + chosen])
        improved = losses[-1] is None or losses[-1] < best
        if improved:
            best, best_round = best if losses[-1] is None else losses[-1], number
        elif number - best_round >= patience:
            break
        step = STEPS[chosen] * rate
        new = {"now_mu": mu - step * F.col("mu_step"), "now_log_sigma": log_sigma - step * F.col("sigma_step")}
        kept = {"mu": new["now_mu"], "log_sigma": new["now_log_sigma"]} if improved else {}
        following = moved.withColumns(new | kept).drop(*gradients).persist(StorageLevel.MEMORY_AND_DISK)
        if number % CHECKPOINT_ROUNDS == CHECKPOINT_ROUNDS - 1:
            cut = following.checkpoint()
            following.unpersist()
            following = cut.persist(StorageLevel.MEMORY_AND_DISK)
        following.count()
        state.unpersist()
        state = following
    return state.drop("now_mu", "now_log_sigma"), losses
