"""Information-theoretic sanitisation of personal data.

E-mail addresses, network addresses, card numbers and phone numbers are found
by their form.  Words can give such an entity away even where it is removed:
the corpus tells how much.  A word discloses an entity when their pointwise
mutual information over the lines of all documents is at least a given share
of the entity's own information content.  Such words are generalised, or
removed where they occur with the entity only.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm.text_arrays import ALPHANUMERIC, text_slices, word_hashes, word_spans
from voltide.sources.store import default_store, save_and_reload

KINDS = ("email", "ip", "card", "phone")
#: Share of an entity's information that a word may not reveal.
DISCLOSURE = 0.9
#: Texts are screened for words of interest with a bitmap of so many bits, whatever the number of such words.
FILTER_BITS = 24

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, since it would have started at the run's first one.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile("[^0-9]")


def _emails(text: str):
    """Addresses from left to right, found from their @ so that long runs of letters cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def entity_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all entities, by kind and start; kinds may overlap."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 and not p[:-3].strip("0") for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _entities(text: str, kind: str, start: int, end: int) -> str:
    value = text[start:end].lower()
    return f"{kind}:{value if kind in ('email', 'ip') else _NOT_DIGIT.sub('', value)}"


def _lines_with_entities(batches):
    """For each line with an entity: the entity and the hashes of the line's other words."""
    for batch in batches:
        entities, words = [], []
        for value in batch.column("text"):
            text = value.as_py() or ""
            spans = entity_spans(text)
            for kind, start, end in spans:
                low, high = text.rfind("\n", 0, start) + 1, text.find("\n", end)
                high = len(text) if high < 0 else high
                rest, at = [], low
                for a, b in sorted((a, b) for _, a, b in spans if a < high and b > low):
                    rest.append(text[at:a])
                    at = max(at, b)
                around = " ".join([*rest, text[at:high]])
                for _, _, data, offsets in text_slices(pa.array([around])):
                    entities.append(_entities(text, kind, start, end))
                    words.append(np.unique(word_hashes(data, offsets, ALPHANUMERIC)[0]).view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(entities, pa.string()), pa.array(words, pa.list_(pa.int64()))], ["entity", "words"])


def _bitmap(words: DataFrame) -> np.ndarray:
    """A bitmap of word hashes; the driver receives at most 2**FILTER_BITS places."""
    places = words.select(F.shiftrightunsigned("word", 64 - FILTER_BITS).cast("int").alias("place")).distinct().toArrow()
    bits = np.zeros(1 << FILTER_BITS, np.uint8)
    bits[places.column("place").to_numpy()] = 1
    return np.packbits(bits, bitorder="little")


def _in(bitmap: np.ndarray, words: np.ndarray) -> np.ndarray:
    place = (words >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return np.flatnonzero(bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1)


def disclosing_words(docs: DataFrame, text: str = "text", disclosure: float = DISCLOSURE) -> DataFrame:
    """Words (by hash) that disclose an entity, and whether they occur ``only_with`` one.

    A word and an entity are associated over the lines of all documents.
    Entities seen once or twice are the most telling ones, so they count like
    all others.  More than half of a word's lines must hold the entity, or
    rare words of texts without any would go too.  A copied
    line changes nothing, as the word and the entity gain the same lines.
    """
    store = default_store(docs.sparkSession)
    texts = docs.select(F.col(text).alias("text"))
    lines = save_and_reload(texts.mapInArrow(_lines_with_entities, "entity string, words array<bigint>"),
                            store, "entity-lines")
    entities = lines.groupBy("entity").agg(F.count("*").alias("entity_lines"))
    pairs = save_and_reload(
        lines.select("entity", F.explode("words").alias("word")).groupBy("entity", "word").agg(F.count("*").alias("together"))
        .join(entities, "entity"), store, "entity-words")
    bitmap = _bitmap(pairs)

    def count(batches):
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                starts = np.unique(np.concatenate([np.flatnonzero(data == 10) + 1, offsets]))
                words, first = word_hashes(data, starts, ALPHANUMERIC)
                hit = _in(bitmap, words)
                line = np.searchsorted(first, hit, side="right")
                once = np.unique(np.stack([words[hit], line.astype(np.uint64)]), axis=1)[0] if len(hit) else words[hit]
                found, uses = np.unique(once, return_counts=True)
                # Word 0 counts all lines.
                yield pa.RecordBatch.from_arrays([pa.array(np.append(found, np.uint64(0)).view(np.int64)),
                                                  pa.array(np.append(uses, len(starts) - 1).astype(np.int64))], ["word", "lines"])

    uses = save_and_reload(texts.mapInArrow(count, "word bigint, lines bigint").groupBy("word").agg(F.sum("lines").alias("lines")),
                           store, "word-lines")
    total = uses.where("word = 0").agg(F.sum("lines")).first()[0] or 1
    information = F.log(F.lit(float(total)) / F.col("entity_lines"))
    revealed = F.log(F.col("together") * F.lit(float(total)) / (F.col("lines") * F.col("entity_lines")))
    likely = 2 * F.col("together") > F.col("lines")
    return (pairs.join(uses, "word").where(likely & (revealed >= disclosure * information))
            .groupBy("word").agg(F.max(F.col("together") >= F.col("lines")).alias("only_with")))


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", disclosure: float = DISCLOSURE) -> DataFrame:
    """Entities and disclosing words of every document.

    Returns ``doc_id``, ``text_key`` (a hash of the text), ``base`` (the
    entities) and ``terms`` (the words), both as arrays of (kind, start, end)
    in characters, by kind and start.  A word's kind is ``generalise`` or
    ``remove``.  Null texts count as empty.
    """
    store = default_store(docs.sparkSession)
    id_type = docs.schema[doc_id].dataType.simpleString()
    words = save_and_reload(disclosing_words(docs, text, disclosure), store, "disclosing-words")
    bitmap = _bitmap(words)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    use = pa.struct([("word", pa.int64()), ("start", pa.int32()), ("end", pa.int32())])

    def scan(batches):
        for batch in batches:
            column = batch.column("text")
            uses = [[] for _ in range(len(column))]
            for start, _, data, offsets in text_slices(column):
                hashes, first = word_hashes(data, offsets, ALPHANUMERIC)
                hit = _in(bitmap, hashes)
                if len(hit):
                    begins, ends, _ = word_spans(data, offsets, ALPHANUMERIC)
                    characters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
                    row = np.searchsorted(first, hit, side="right") - 1
                    base = characters[offsets[row]]
                    for r, w, a, b in zip(row, hashes[hit].view(np.int64), characters[begins[hit]] - base, characters[ends[hit]] - base):
                        uses[start + r].append({"word": int(w), "start": int(a), "end": int(b)})
            base = [[dict(zip(("kind", "start", "end"), s)) for s in entity_spans(t.as_py() or "")] for t in column]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("text_key"), pa.array(base, pa.list_(span)),
                                              pa.array(uses, pa.list_(use))], ["doc", "text_key", "base", "uses"])

    found = save_and_reload(
        docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("text_key"), F.col(text).alias("text")).mapInArrow(
            scan, f"doc {id_type}, text_key bigint, base array<struct<kind:string,start:int,end:int>>, "
                  "uses array<struct<word:bigint,start:int,end:int>>"), store, "entity-spans")
    terms = (found.select("doc", "text_key", F.explode("uses").alias("use")).distinct().join(words, F.col("use.word") == words.word)
             .groupBy("doc", "text_key").agg(F.sort_array(F.collect_list(F.struct(
                 F.when(F.col("only_with"), "remove").otherwise("generalise").alias("kind"),
                 F.col("use.start").alias("start"), F.col("use.end").alias("end")))).alias("terms"))
             .select(F.col("doc").alias("__doc"), F.col("text_key").alias("__key"), "terms"))
    return (found.join(terms, F.col("doc").eqNullSafe(F.col("__doc")) & F.col("text_key").eqNullSafe(F.col("__key")), "left")
            .select(F.col("doc").alias(doc_id), "text_key", "base", F.coalesce("terms", F.array()).alias("terms")))


def sanitise(text: str | None, base: list | None, terms: list | None) -> str | None:
    """``text`` with entities replaced by their kind, disclosing words by ``<word>``, and words to remove left out."""
    if text is None:
        return None
    out, at = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in [*(base or []), *(terms or [])]):
        if start >= at:
            out += [text[at:start], {"generalise": "<word>", "remove": ""}.get(kind, f"<{kind}>")]
        at = max(at, end)
    return "".join([*out, text[at:]])


def sanitised_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``docs`` with sanitised texts; columns stay as they are."""
    found = personal_data(docs, doc_id, text, **options).where("size(base) + size(terms) > 0").dropDuplicates([doc_id, "text_key"])
    found = found.select(F.col(doc_id).alias("__doc"), F.col("text_key").alias("__key"), F.col("base").alias("__base"), F.col("terms").alias("__terms"))
    cleaned = F.udf(sanitise, "string")(F.col(text), F.col("__base"), F.col("__terms"))
    return (docs.join(found, F.col(doc_id).eqNullSafe(F.col("__doc")) & (F.xxhash64(text) == F.col("__key")), "left")
            .withColumn(text, cleaned).select(*docs.columns))


def document_personal_data(spark: SparkSession, data: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data(spark.read.parquet(f"{data}/documents.parquet"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(F.col("base")).cast("binary"), 256).alias("base_sha256"),
                        joined(F.concat("base", "terms")).alias("spans"))
