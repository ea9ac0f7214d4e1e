"""Language identification with bit-sliced Bloom filters over byte 4-grams.

Every language owns one bit of a shared table of masks, so one probe returns
all languages whose filter has the n-gram.  A language's filter holds the
n-grams that make up at least a minimum share of its training text; as
shares sum to one, this bounds the filters whatever the amount of text.  For
a document, the hits of each language are counted, the false positives that
its filter's fill predicts are taken off, and the largest share decides.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm.folds import held_out
from voltide.llm.text_arrays import mix, text_slices

UNDETERMINED = "und"
PROBES = 3
#: Least share of a language's n-grams that an n-gram must make up to enter its filter.
MIN_SHARE = 1e-5
#: Share of common n-grams from which a text counts as being in a language.  Of 51,000 clean documents none had less than
#: 0.42; encoded data and languages with other words have under 0.14.
MIN_SCORE = 0.2
#: Table positions; with at most 1 / MIN_SHARE n-grams a language, at most 14 % of its bits are set.
POSITIONS = 1 << 21

_LETTERS = np.array([chr(b).isalpha() and b < 0x80 for b in range(256)])
_FOLD = np.array([b | 0x20 if _LETTERS[b] else b if b >= 0x80 else 0x20 for b in range(256)], np.uint32)


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed 4-byte n-grams with at least two letter bytes in a row at their start, and the row of each."""
    if len(data) < 4:
        return np.zeros(0, np.uint32), np.zeros(len(offsets), int)
    b = _FOLD[data]
    grams = b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]
    fits = (b[1:-2] != 0x20) & (b[2:-1] != 0x20)
    for back in (1, 2, 3):
        edge = offsets[1:-1] - back
        fits[edge[(edge >= 0) & (edge < len(fits))]] = False
    at = np.flatnonzero(fits)
    return grams[at], np.searchsorted(at, offsets)


def _count(batches):
    for batch in batches:
        langs = batch.column("lang").dictionary_encode()
        codes = langs.indices.to_numpy()
        for start, stop, data, offsets in text_slices(batch.column("text")):
            grams, first = _ngrams(data, offsets)
            rows = np.repeat(codes[start:stop], np.diff(first))
            for code in np.unique(rows):
                found, counts = np.unique(grams[rows == code], return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.DictionaryArray.from_arrays(np.full(len(found), code, np.int32), langs.dictionary).cast(pa.string()),
                    pa.array(found.astype(np.int64)), pa.array(counts)], ["lang", "gram", "n"])


@dataclass
class LanguageFilters:
    """Trained filters: ``masks[w, p]`` has bit b set if the filter of language 64 w + b has position p."""

    languages: list[str]
    masks: np.ndarray
    false_positives: np.ndarray


def _positions(grams: np.ndarray) -> list[np.ndarray]:
    h = mix(grams.astype(np.uint64) + np.uint64(1))
    return [((h >> np.uint64(21 * k)) & np.uint64(POSITIONS - 1)).astype(np.int64) for k in range(PROBES)]


def train_language_filters(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageFilters:
    """Filters learned from all rows of ``docs`` that have a text and a language.

    The driver receives at most 1 / MIN_SHARE n-grams for each language.
    """
    counts = (docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
              .mapInArrow(_count, "lang string, gram bigint, n bigint")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    kept = counts.join(totals, "lang").where(F.col("n") >= MIN_SHARE * F.col("total")).select("lang", "gram").toPandas()
    languages = sorted(kept["lang"].unique())
    masks = np.zeros((max(1, -(-len(languages) // 64)), POSITIONS), np.uint64)
    fill = np.zeros(len(languages))
    for k, name in enumerate(languages):
        at = np.unique(np.concatenate(_positions(kept.loc[kept["lang"] == name, "gram"].to_numpy())))
        masks[k // 64, at] |= np.uint64(1) << np.uint64(k % 64)
        fill[k] = len(at) / POSITIONS
    return LanguageFilters(languages, masks, fill ** PROBES)


def _has_letter(text: str | None) -> bool:
    return any(unicodedata.category(c)[0] == "L" for c in text or "")


def identify_languages(docs: DataFrame, filters: LanguageFilters, text: str = "text") -> DataFrame:
    """``docs`` without its text column, with ``lang_pred`` and ``score``.

    ``score`` is the share of the text's n-grams that are common in the
    predicted language.  Texts that are null or have no letter are ``und``
    with score 0; so is every text when no language was learned.  Columns of
    ``docs`` that are named like a result are replaced.  A text too
    short for an n-gram, or with equal shares, gets the first of the best
    languages in alphabetical order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    others = [c for c in docs.columns if c not in (text, "lang_pred", "score")]

    def predict(batches):
        model = shared.value
        for batch in batches:
            names, scores = [], []
            column = batch.column("__text")
            for start, stop, data, offsets in text_slices(column):
                grams, first = _ngrams(data, offsets)
                total = np.diff(first)
                shares = np.zeros((stop - start, len(model.languages)))
                places = _positions(grams)
                for word in range(len(model.masks)):
                    table = model.masks[word]
                    found = table[places[0]] & table[places[1]] & table[places[2]]
                    for k in range(64 * word, min(64 * word + 64, len(model.languages))):
                        hits = np.concatenate([[0], np.cumsum(found >> np.uint64(k % 64) & np.uint64(1))])[first]
                        wrong = model.false_positives[k]
                        shares[:, k] = (np.diff(hits.astype(np.int64)) - wrong * total) / (1 - wrong) / np.maximum(total, 1)
                letters = np.concatenate([[0], np.cumsum(_LETTERS[data])])[offsets]
                for row in range(stop - start):
                    known = bool(model.languages) and (letters[row + 1] > letters[row]
                                                       or _has_letter(column[start + row].as_py()))
                    best = int(np.argmax(shares[row])) if known else 0
                    names.append(model.languages[best] if known else UNDETERMINED)
                    scores.append(float(np.clip(shares[row, best], 0, 1)) if known else 0.0)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names[1:], "lang_pred", "score"])

    kept = docs.select(F.col(text).alias("__text"), *others)
    schema = kept.drop("__text").withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    return kept.mapInArrow(predict, schema)


def document_languages(spark: SparkSession, data: str) -> DataFrame:
    """The predicted language of every document; one document in three is held out of training."""
    docs = spark.read.parquet(f"{data}/documents.parquet").withColumn("held_out", held_out())
    filters = train_language_filters(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), filters)


def keep_identified(docs: DataFrame, text: str = "text", lang: str = "lang", min_score: float = MIN_SCORE) -> DataFrame:
    """The documents whose text is in a language that ``docs`` states for some of its rows.

    Texts without any letter are rejected, and so are those in which less
    than ``min_score`` of the n-grams are common in the best language, such
    as encoded data or a language that no row states.  If no row states a
    language, every text with a letter stays.  Null and empty texts go;
    repeated rows are judged alike.  Columns stay as they are.
    """
    filters = train_language_filters(docs, text, lang)
    if not filters.languages:
        return docs.where(F.col(text).rlike(r"\p{L}"))
    rows = docs.select(F.struct(*docs.columns).alias("__row"), F.col(text).alias("__copy"))
    found = identify_languages(rows, filters, "__copy")
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)).select("__row.*")
