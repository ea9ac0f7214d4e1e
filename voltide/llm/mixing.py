"""Mix text sources to target weights that change over the course of training.

Each source has a weight schedule over training time from 0 to 1.  The
integral of a schedule is the source's share of the mix, and its running
integral is the source's cumulative demand for words.  A source's documents
stand in a fixed random order, repeated as often as the demand needs; a
document's position is the time at which the demand reaches it.  Sorting by
position interleaves the sources so that every stretch of training sees them
in the proportions that the schedules ask for there.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.operators.running import running_totals
from voltide.sources.store import Workspace

WORDS = r"[^\x20\x09-\x0D]+"


def _running_integrals(schedules: Sequence[Sequence[float]]) -> np.ndarray:
    """Per schedule, the integral of its weights from 0 to each of its evenly spaced times."""
    weights = np.asarray(schedules, float)
    steps = (weights[:, 1:] + weights[:, :-1]) / 2 / (weights.shape[1] - 1)
    return np.concatenate([np.zeros((len(weights), 1)), np.cumsum(steps, 1)], 1)


def reached_at(demand: Column, schedule: Column, schedules: Sequence[Sequence[float]]) -> Column:
    """The time from 0 to 1 at which a schedule's running integral is ``demand`` of its total (0 to 1)."""
    integrals, width = _running_integrals(schedules), 1 / (len(schedules[0]) - 1)

    def value(table, k):
        return F.element_at(F.array(*[F.lit(float(row[k])) for row in table]), schedule + 1)

    due = demand * value(integrals, -1)
    found = F.lit(1.0)
    for k in reversed(range(len(schedules[0]) - 1)):
        # Inside a step the weight is linear, so the integral is a parabola; this form of its root has no cancellation.
        left = F.greatest(due - value(integrals, k), F.lit(0.0))
        start, slope = value(schedules, k), (value(schedules, k + 1) - value(schedules, k)) / width
        root = F.sqrt(F.greatest(start * start + 2 * slope * left, F.lit(0.0)))
        inside = F.coalesce(F.try_divide(2 * left, start + root), F.lit(0.0))
        found = F.when(due < value(integrals, k + 1), k * width + F.least(inside, F.lit(width))).otherwise(found)
    return found


def word_targets(sources: DataFrame, words: float, max_repeats: float) -> DataFrame:
    """Adds ``target`` to ``sources(source_size, weight, ...)``: ``words`` shared out by weight, up to a limit.

    No source gets more than ``max_repeats`` times its size.  What it cannot
    take goes to the others by weight, until none is above its limit.  Only
    sums over the sources reach the driver.
    """
    limit = F.col("source_size") * float(max_repeats)
    per_weight, before = 0.0, -1.0
    while per_weight > before:
        full = F.col("weight") * per_weight >= limit
        sums = sources.agg(F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        before, per_weight = per_weight, (words - sums[0]) / sums[1] if sums[1] else per_weight
    return sources.withColumn("target", F.least(F.col("weight") * per_weight, limit))


def mix_sources(docs: DataFrame, schedules: Sequence[Sequence[float]], share: float = 1.0, max_repeats: float = 2.0,
                doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Every document with its places in a mix of ``share`` times all words, sorted by the first of them.

    A schedule is a list of weights at evenly spaced times from 0 to 1, with
    a straight line between them; all have the same number, two at least.
    Sources, in the order of their names with null last, take the schedules
    in turn.  A source's target is its integrated weight's part of the mix,
    and at most ``max_repeats`` times its size.  The document at which a
    source's target is reached gives only the words still due.

    Sizes count words between ASCII white space; null texts and texts without
    words have size 0 and no place.  The order within a source depends on the
    documents' ids and sizes alone, so reruns agree, whatever the partitions;
    repeated rows are documents of their own.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``,
    ``taken`` (the words that the mix takes, repeats counted) and ``uses``,
    an array of (``position``, ``words``).
    """
    work = Workspace(docs.sparkSession, "mix")
    rows = work.save(docs.select(
        F.col(doc_id).alias("doc"), F.col(source).cast("string").alias("source"),
        # Sorts by name with null last, and joins null to null.
        F.coalesce(F.concat(F.lit("0"), F.col(source).cast("string")), F.lit("1")).alias("source_key"),
        F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(doc_id).cast("string"), F.lit("mix")).alias("shuffled")), "sizes")
    sources = work.save(rows.groupBy("source_key").agg(F.sum("size").alias("source_size")).withColumn("all", F.lit(0)), "source-sizes")
    sources = work.save(running_totals(sources, ["all"], ["source_key"], {"place": F.lit(1)}, work), "sources")
    integrals = _running_integrals(schedules)[:, -1]
    schedule = (F.col("place") % len(schedules)).cast("int")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in integrals]), schedule + 1)
    words = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = word_targets(sources.select("source_key", "source_size", schedule.alias("schedule"), weight.alias("weight")),
                           words, max_repeats)

    ordered = (running_totals(rows, ["source_key"], ["shuffled", "doc", "size"], {"before": F.col("size")}, work)
               .join(targets.drop("weight"), "source_key"))

    def use(repeat):
        start = F.col("before") + repeat * F.col("source_size")
        taken = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - start))
        demand = F.coalesce(F.try_divide(start.cast("double"), F.col("target")), F.lit(0.0))
        return F.struct(reached_at(demand, F.col("schedule"), schedules).alias("position"), taken.cast("long").alias("words"))

    uses = F.filter(F.array(*[use(k) for k in range(math.ceil(max_repeats))]), lambda x: x["words"] > 0)
    return (ordered.select(F.col("doc").alias(doc_id), "source", "size", "source_size", "target", uses.alias("uses"))
            .withColumn("taken", F.aggregate("uses", F.lit(0).cast("long"), lambda total, x: total + x["words"]))
            .orderBy(F.try_element_at("uses", F.lit(1))["position"].asc_nulls_last(), doc_id))


def training_order(mix: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """One row per use of a document, sorted by its position in training: ``doc_id``, ``source``, ``position``, ``words``."""
    return mix.select(doc_id, "source", F.inline("uses")).orderBy("position", doc_id)


#: Sources of the first kind fade out slowly, the others gain towards the end; the integrals are 5, 2 and 1.
FADING_SCHEDULES = ((6.0, 5.0, 4.0), (1.0, 2.0, 3.0), (0.5, 1.0, 1.5))


def mixed_documents(spark: SparkSession, data: str) -> DataFrame:
    """All documents with the words that a mix of one and a half times their total takes from each."""
    mix = mix_sources(spark.read.parquet(f"{data}/documents.parquet"), FADING_SCHEDULES, share=1.5)
    return mix.select("doc_id", "size", "source_size", "target", "taken",
                      F.try_element_at("uses", F.lit(1))["position"].alias("first_position"))
