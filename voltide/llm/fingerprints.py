"""Document fingerprints: a quartile bucket digest of hashed byte triplets.

All byte triplets of a text are counted in hashed buckets.  The digest holds
the logarithm of the length and, for each bucket, the quarter of the buckets
that its count falls in.  Small edits move few buckets by one quarter, so the
difference of two digests is bounded and grows with the edited share.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1024
#: Mean difference of a bucket's quarters in unrelated random digests, where likeness reaches 0.
UNRELATED = 1.25
#: Steps of the length byte for each doubling, and their weight in bucket quarters.
LENGTH_STEPS, LENGTH_WEIGHT = 4, BUCKETS / 64
_TRIPLET = np.random.default_rng(41).integers(0, BUCKETS, (3, 256), dtype=np.uint16)


def fingerprint(text: str | None) -> bytes:
    """The digest: one length byte, then two bits for each bucket.  Null counts as an empty text."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    if len(data) < 3:
        counts = np.zeros(BUCKETS, int)
    else:
        buckets = _TRIPLET[0][data[:-2]] ^ _TRIPLET[1][data[1:-1]] ^ _TRIPLET[2][data[2:]]
        counts = np.bincount(buckets, minlength=BUCKETS)
    quarters = np.partition(counts, [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4])[
        [BUCKETS // 4, BUCKETS // 2, 3 * BUCKETS // 4]]
    codes = ((counts > quarters[0]).astype(np.uint8) + (counts > quarters[1]) + (counts > quarters[2])).reshape(-1, 4)
    length = min(255, round(LENGTH_STEPS * math.log2(len(data) + 1)))
    return bytes([length]) + (codes @ np.array([64, 16, 4, 1], np.uint8)).tobytes()


def likeness(left: bytes, right: bytes) -> float:
    """1 for equal digests down to 0 for digests that differ as much as unrelated ones."""
    a, b = (np.frombuffer(x, np.uint8)[1:, None] >> np.array([6, 4, 2, 0], np.uint8) & 3 for x in (left, right))
    difference = np.abs(a.astype(np.int8) - b).sum() + LENGTH_WEIGHT * abs(left[0] - right[0])
    return max(0.0, 1 - float(difference) / (UNRELATED * BUCKETS))


def with_next_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents in blocks of successive ids: (block, guest, doc, text), sorted inside each partition.

    Each block ends with a guest, the first document of the next block, or
    of the first one after the last.  One exchange of the texts thus brings
    every document together with the one that follows it.
    """
    spark = docs.sparkSession
    n = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.select(F.col(doc_id).cast("double").alias("id")).approxQuantile(
        "id", [k / n for k in range(1, n)], 0.1 / n)))
    block = F.coalesce(F.expr(f"size(filter(array({', '.join(f'{c!r}D' for c in cuts)}), c -> c <= cast(`{doc_id}` as double)))")
                       if cuts else F.lit(0), F.lit(0))
    placed = docs.select(block.alias("block"), F.col(doc_id).alias("doc"), F.col(text).alias("text"))
    firsts = sorted((r.block, r.doc) for r in placed.groupBy("block").agg(F.min("doc").alias("doc")).collect())
    # One row per block, however many documents there are.
    guests = spark.createDataFrame([(first, firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)],
                                   f"first {docs.schema[doc_id].dataType.simpleString()}, visits int")
    stay = F.struct(F.col("block"), F.lit(False).alias("guest"))
    visit = F.struct(F.col("visits").alias("block"), F.lit(True).alias("guest"))
    return (placed.join(F.broadcast(guests), F.col("doc").eqNullSafe(F.col("first")), "left")
            .select(F.explode(F.when(F.col("visits").isNotNull(), F.array(stay, visit)).otherwise(F.array(stay))).alias("at"), "doc", "text")
            .select("at.*", "doc", "text").repartition("block").sortWithinPartitions("block", "guest", "doc", "text"))


def _compare(batches):
    held = None
    out = []

    def compared(doc, text, own, follower, following):
        taken = len(text) // 4
        edited = text[:len(text) - taken] + follower[:taken]
        changed = fingerprint(edited)
        return (doc, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), own.hex(), changed.hex(),
                likeness(own, changed), likeness(own, following))

    def table():
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)],
                                          ["doc", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                           "near_edited", "near_next"])

    for batch in batches:
        for block, guest, doc, text in zip(*(batch.column(c) for c in ("block", "guest", "doc", "text"))):
            text = text.as_py() or ""
            own = fingerprint(text)
            if held and held[0] == block:
                out.append(compared(*held[1:], text, own))
            held = None if guest.as_py() else (block, doc.as_py(), text, own)
        if out:
            yield table()
            out.clear()


def fingerprint_stability(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's fingerprint beside that of an edited copy and of the next document.

    The copy has the last quarter of its characters replaced by the
    beginning of the document with the next greater id (after the last: the
    first), so the table shows how well the digest tells edits from other
    texts.  Ids are numbers; rows that share an id follow each other in the
    order of their texts.
    """
    id_type = docs.schema[doc_id].dataType.simpleString()
    found = with_next_text(docs, doc_id, text).mapInArrow(
        _compare, f"doc {id_type}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")
    return found.withColumnRenamed("doc", doc_id)


def document_fingerprints(spark: SparkSession, data: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return fingerprint_stability(spark.read.parquet(f"{data}/documents.parquet"))
