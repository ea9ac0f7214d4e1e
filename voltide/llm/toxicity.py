"""Toxicity scores from class-conditional Kneser-Ney models of words and word pairs.

An expression is a word or a pair of words.  Its weight in a class is its
continuation count: the number of different words that it follows there, and
no more than the number of texts that use it.  Repetition inside a text and
copied passages thus hardly weigh.  Discounted class counts are smoothed with
backoff counts that the classes share, taken from the whole corpus.  Where a
class difference of an expression is no more than chance, only the shared
counts would speak, and they are the same for both classes; so a pair without
such a difference backs off to its second word, and a word to the share of
likelihood that each class leaves to all others.  The difference of
log-likelihoods per word is turned into a probability by a logistic curve
fitted on labelled texts that the counts leave out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from voltide.llm.folds import held_out
from voltide.llm.text_arrays import ALPHANUMERIC, mix, text_slices, word_hashes

DISCOUNT = 0.75
#: A class difference is attested from so many standard errors on.
ATTESTED = 4.0
#: Least number of texts with an attested expression.
MIN_TEXTS = 5
#: Labelled texts that a model is trained on; more are sampled down to about this number.
MAX_LABELLED = 50_000
#: Calibration sees texts as counts per score step, so its input is bounded for any number of texts.
SCORE_STEPS = 2000
SCORE_RANGE = 2.0
_PAIR = np.uint64(0xD6E8FEB86659FD93)
#: In place of the word before: the start of a text, and the counts of an expression after anything.
_START, _ANY = 0, 1
WORD, PAIR = 0, 1


def _expressions(data: np.ndarray, offsets: np.ndarray):
    """Hashes of each position's word, of the pair that ends there, of the words before each, and each text's first position."""
    words, first = word_hashes(data, offsets, ALPHANUMERIC)
    begins = first[:-1][np.diff(first) > 0]
    before = np.roll(words, 1)
    before[begins] = _START
    earlier = np.roll(before, 1)
    earlier[begins] = _START
    return (words, mix(before * _PAIR + words)), (before, earlier), first


def _pairs(batches):
    """In how many texts of a slice each pair occurs."""
    for batch in batches:
        for start, stop, data, offsets in text_slices(batch.column("text")):
            expressions, _, first = _expressions(data, offsets)
            rows = np.repeat(np.arange(start, stop), np.diff(first)).astype(np.uint64)
            _, once = np.unique(mix(expressions[PAIR] + rows * _PAIR), return_index=True)
            said, texts = np.unique(expressions[PAIR][once], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(said.view(np.int64)), pa.array(texts)], ["said", "n"])


def _expression_counts(labelled: DataFrame) -> DataFrame:
    """In how many toxic and ordinary texts each expression occurs, after each word and after anything.

    Of the pairs, only those in MIN_TEXTS toxic texts are counted; the number of labelled texts bounds them.
    """
    in_toxic_texts = (labelled.where("toxic = 1").select("text").mapInArrow(_pairs, "said bigint, n bigint")
                      .groupBy("said").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_TEXTS).select("said").toPandas())
    pairs = labelled.sparkSession.sparkContext.broadcast(np.sort(in_toxic_texts["said"].to_numpy(np.int64).view(np.uint64)))

    def count(batches):
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            for start, stop, data, offsets in text_slices(batch.column("text")):
                expressions, previous, first = _expressions(data, offsets)
                texts_of = np.repeat(np.arange(start, stop), np.diff(first))
                for kind in (WORD, PAIR):
                    said, before, rows = expressions[kind], previous[kind], texts_of
                    if kind == PAIR:
                        chosen = _find(pairs.value, said)[1]
                        said, before, rows = said[chosen], before[chosen], rows[chosen]
                    for context in (before, np.full(len(said), _ANY, np.uint64)):
                        key = mix(context * _PAIR + said)
                        _, once = np.unique(mix(key + rows.astype(np.uint64) * _PAIR), return_index=True)
                        _, at, which = np.unique(key[once], return_index=True, return_inverse=True)
                        texts = np.bincount(which, minlength=len(at))
                        in_toxic = np.bincount(which, toxic[rows[once]], len(at)).astype(np.int64)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(at), kind, np.int32)), pa.array(said[once][at].view(np.int64)),
                             pa.array(context[once][at].view(np.int64)), pa.array(in_toxic), pa.array(texts - in_toxic)],
                            ["kind", "said", "before", "toxic", "ordinary"])

    return (labelled.select("text", "toxic").mapInArrow(count, "kind int, said bigint, before bigint, toxic bigint, ordinary bigint")
            .groupBy("kind", "said", "before").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


@dataclass
class ToxicityModel:
    """Per kind, the hashes of attested expressions (sorted) and their log-likelihood differences; and that of all other words.

    A logistic curve turns the mean difference of a text into its score.
    """

    said: tuple[np.ndarray, np.ndarray]
    differences: tuple[np.ndarray, np.ndarray]
    other_difference: float
    slope: float = 1.0
    intercept: float = 0.0

    def of(self, expressions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The difference at each position: of the pair if it is attested, else of the word."""
        out = np.full(len(expressions[WORD]), self.other_difference)
        for kind in (WORD, PAIR):
            at, known = _find(self.said[kind], expressions[kind])
            out[known] = self.differences[kind][at[known]]
        return out


def _find(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(sorted_values):
        return np.zeros(len(values), int), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return at, sorted_values[at] == values


def _shared_shares(corpus: DataFrame, said: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The share of all words and pairs of ``corpus(text)`` that each of these expressions makes up."""
    known = corpus.sparkSession.sparkContext.broadcast(said)

    def count(batches):
        totals = [np.zeros(len(values) + 1, np.int64) for values in known.value]
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                expressions, _, _ = _expressions(data, offsets)
                for kind in (WORD, PAIR):
                    at, found = _find(known.value[kind], expressions[kind])
                    totals[kind] += np.bincount(np.where(found, at, len(totals[kind]) - 1), minlength=len(totals[kind]))
        for kind in (WORD, PAIR):
            at = np.flatnonzero(totals[kind])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), kind, np.int32)), pa.array(at), pa.array(totals[kind][at])],
                                             ["kind", "place", "n"])

    counts = corpus.mapInArrow(count, "kind int, place bigint, n bigint").groupBy("kind", "place").agg(F.sum("n").alias("n")).toPandas()
    shares = []
    for kind in (WORD, PAIR):
        mine = counts[counts["kind"] == kind]
        n = np.bincount(mine["place"], mine["n"], len(said[kind]) + 1)
        shares.append(n[:-1] / max(n.sum(), 1))
    return tuple(shares)


def _differences(counts, totals: dict[str, int], shared: np.ndarray) -> tuple[np.ndarray, float]:
    """Log-likelihood differences from class counts and shared shares: of each expression, and of all others."""
    logs, free = [], []
    for name in ("toxic", "ordinary"):
        own = np.maximum(counts[name].to_numpy() - DISCOUNT, 0) / max(totals[name], 1)
        free.append(max(1 - own.sum(), 1e-9))
        logs.append(np.log(own + free[-1] * np.maximum(shared, 1e-12)))
    return logs[0] - logs[1], float(np.log(free[0] / free[1]))


def _with_difference(docs: DataFrame, model: ToxicityModel, text: str) -> DataFrame:
    """``docs`` without its text column, with the mean log-likelihood difference per word as ``__difference``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            means = []
            for _, _, data, offsets in text_slices(batch.column("__text")):
                expressions, _, first = _expressions(data, offsets)
                sums = np.concatenate([[0], np.cumsum(shared.value.of(expressions))])[first]
                n = np.diff(first)
                means.append(np.where(n > 0, np.diff(sums) / np.maximum(n, 1), shared.value.other_difference))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(np.concatenate([*means, []]))],
                                             [*batch.schema.names[1:], "__difference"])

    kept = docs.select(F.col(text).alias("__text"), *[c for c in docs.columns if c != text])
    return kept.mapInArrow(score, kept.drop("__text").withColumn("__difference", F.lit(0.0)).schema)


def _fit_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic curve by Newton steps, with a small ridge for separable labels."""
    scale = max(float(np.sqrt(np.average(x ** 2, weights=weight))), 1e-9)
    design, beta = np.stack([x / scale, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - 1e-2 * beta
        step = np.linalg.solve((design * (weight * p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), gradient)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def train_toxicity_model(labelled: DataFrame, corpus: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text",
                         toxic: str = "toxic") -> ToxicityModel:
    """A model from the rows of ``labelled`` with a label; a fifth of them, by a hash of the id, fit the curve.

    The shared backoff counts cover all texts of ``corpus``, or of
    ``labelled`` if there is none.  The driver receives only expressions with
    an attested class difference, whose number the labelled texts bound.
    """
    rows = (labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic"),
                            (F.pmod(F.xxhash64(F.col(doc_id).cast("string")), F.lit(5)) == 0).alias("calibrate"))
            .where("toxic is not null"))
    counted = rows.where("not calibrate")
    sizes = {bool(r.toxic): r["count"] for r in counted.groupBy("toxic").count().collect()}
    n_toxic, n_ordinary = max(sizes.get(True, 0), 1), max(sizes.get(False, 0), 1)
    counts = _expression_counts(counted)
    anywhere = F.col("before") == _ANY

    def settings(name):
        return F.least(F.count_if(~anywhere & (F.col(name) > 0)), F.max(F.when(anywhere, F.col(name)))).alias(name)

    pooled = (F.col("toxic") + F.col("ordinary")) / (n_toxic + n_ordinary)
    error = F.sqrt(pooled * (1 - pooled) * (1 / n_toxic + 1 / n_ordinary))
    totals = Observation()
    found = (counts.groupBy("kind", "said").agg(settings("toxic"), settings("ordinary"))
             .observe(totals, *[F.sum(F.when(F.col("kind") == kind, F.col(c))).alias(f"{c}{kind}")
                                for kind in (WORD, PAIR) for c in ("toxic", "ordinary")])
             .where((F.abs(F.col("toxic") / n_toxic - F.col("ordinary") / n_ordinary) > ATTESTED * error)
                    & (F.col("toxic") + F.col("ordinary") >= MIN_TEXTS)).toPandas())
    found["said"] = found["said"].to_numpy(np.int64).view(np.uint64)
    found = found.sort_values("said")
    attested = [found[found["kind"] == kind] for kind in (WORD, PAIR)]
    said = tuple(part["said"].to_numpy() for part in attested)
    shares = _shared_shares((labelled if corpus is None else corpus).select(F.col(text).alias("text")), said)
    (words, other), (pairs, _) = [
        _differences(part, {c: totals.get[f"{c}{kind}"] or 0 for c in ("toxic", "ordinary")}, shares[kind])
        for kind, part in enumerate(attested)]
    model = ToxicityModel(said, (words, pairs), other)
    step = F.round(F.greatest(F.lit(-SCORE_RANGE), F.least(F.lit(SCORE_RANGE), "__difference")) * (SCORE_STEPS / SCORE_RANGE))
    seen = (_with_difference(rows.where("calibrate"), model, "text")
            .groupBy(step.alias("step"), "toxic").count().toPandas())
    if seen["toxic"].nunique() > 1:
        model.slope, model.intercept = _fit_curve(seen["step"].to_numpy() * SCORE_RANGE / SCORE_STEPS,
                                                  seen["toxic"].to_numpy(float), seen["count"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """``docs`` without its text column, with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null texts, and texts without words, score like texts of rare words only.
    Columns of ``docs`` that are named like a result are replaced.
    """
    scored = _with_difference(docs, model, text)
    curve = 1 / (1 + F.exp(-(F.lit(model.slope) * F.col("__difference") + F.lit(model.intercept))))
    return (scored.withColumn("score", curve).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
            .drop("__difference"))


def with_labels(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, doc_id: str = "doc_id") -> DataFrame:
    """The documents named in ``labels``, or about ``max_labelled`` of them, chosen by a hash of their ids.

    The chosen labels are a few bytes each and their number is bounded, so they go to the texts and no text moves.
    """
    share = min(1.0, max_labelled / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64(F.col(doc_id).cast("string"), F.lit("labels")), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.join(F.broadcast(chosen), doc_id)


def document_toxicity(spark: SparkSession, data: str) -> DataFrame:
    """The toxicity of every document; one document in three is held out of training."""
    docs = spark.read.parquet(f"{data}/documents.parquet").withColumn("held_out", held_out())
    labels = spark.read.parquet(f"{data}/labels.parquet").where(~held_out()).select("doc_id", "toxic").where("toxic is not null")
    model = train_toxicity_model(with_labels(docs.select("doc_id", "text"), labels), docs.select("text"))
    return score_toxicity(docs.select("doc_id", "held_out", "text"), model)
