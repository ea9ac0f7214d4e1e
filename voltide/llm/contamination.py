"""Benchmark decontamination by size-partitioned MinHash containment search.

Test items are short and documents long, so their Jaccard similarity says
little; what matters is how much of the item the document contains.  Items
are partitioned by their number of shingles, and each partition has its own
sketch length: for each of so many permutations, the item's least shingle.
The share of these that occur in a document estimates the containment
without bias, whatever the document's length.  Pairs whose estimate could
belong to a true match are then verified on all shingles of the item.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltide.llm.text_arrays import ALPHANUMERIC, mix, shingles, text_slices, word_hashes, word_ngrams
from voltide.sources.store import default_store, save_and_reload

#: Documents are first screened with a bitmap of so many bits, whatever the number of items.
FILTER_BITS = 24


def sketch_length(n_shingles: int) -> int:
    """Permutations for an item's size partition: 64, and 32 more for each doubling beyond 64 shingles."""
    return 64 + 32 * max(0, math.ceil(math.log2(max(n_shingles, 1) / 64)))


def _item_shingles(words: int):
    seeds = np.random.default_rng(21).integers(1, 1 << 63, 4096, dtype=np.uint64)

    def run(batches):
        for batch in batches:
            for start, stop, data, offsets in text_slices(batch.column("text")):
                hashes, first = word_hashes(data, offsets, ALPHANUMERIC)
                for k, found in enumerate(shingles(hashes, first, words)):
                    if not len(found):
                        continue
                    length = sketch_length(len(found))
                    picked = np.zeros(len(found), np.int32)
                    for seed in seeds[:length]:
                        picked[np.argmin(mix(found ^ seed))] += 1
                    n = len(found)
                    yield pa.RecordBatch.from_pydict({
                        "item": batch.column("item").slice(start + k, 1).take(pa.array(np.zeros(n, int))),
                        "shingle": found.view(np.int64),
                        "picked": picked,
                        "sketch": np.full(n, length, np.int32),
                        "item_shingles": np.full(n, n, np.int32),
                        "width": np.full(n, min(words, first[k + 1] - first[k]), np.int32),
                    })

    return run


def _hits(bitmap: np.ndarray, widths: list[int]):
    def run(batches):
        for batch in batches:
            for start, stop, data, offsets in text_slices(batch.column("text")):
                hashes, first = word_hashes(data, offsets, ALPHANUMERIC)
                for width in widths:
                    grams, bounds = word_ngrams(hashes, first, width)
                    place = (grams >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                    hit = np.flatnonzero(bitmap[place >> 3] >> (place & 7).astype(np.uint8) & 1)
                    row = np.searchsorted(bounds, hit, side="right") - 1
                    yield pa.RecordBatch.from_pydict({
                        "doc": batch.column("doc").take(pa.array(start + row)),
                        "shingle": grams[hit].view(np.int64),
                    })

    return run


def find_test_items(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    item_id: str = "item_id", item_text: str = "text", words: int = 5, containment: float = 0.8,
                    miss_probability: float = 1e-6) -> DataFrame:
    """Pairs of a document and a test item at least ``containment`` of whose shingles it contains.

    Words are runs of letters and digits, A-Z lower-cased; a shingle is
    ``words`` successive words, or the whole item if that is shorter.  A true
    match is missed by the sketches with at most ``miss_probability``; no
    false match remains.  Null and wordless texts match nothing.  Documents
    that share an id count as one.  Returns ``doc_id``, ``item_id``,
    ``shared_shingles``, ``item_shingles`` and ``containment``, under the
    names that the id columns have.
    """
    spark = docs.sparkSession
    id_type, item_type = docs.schema[doc_id].dataType.simpleString(), items.schema[item_id].dataType.simpleString()
    index = save_and_reload(
        items.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).dropDuplicates().mapInArrow(
            _item_shingles(words),
            f"item {item_type}, shingle bigint, picked int, sketch int, item_shingles int, width int"),
        default_store(spark), "test-item-shingles")
    # The bitmap bounds what the driver receives: at most 2**FILTER_BITS places.
    places = (index.select(F.shiftrightunsigned("shingle", 64 - FILTER_BITS).cast("int").alias("place"))
              .distinct().toArrow().column("place").to_numpy())
    bits = np.zeros(1 << FILTER_BITS, np.uint8)
    bits[places] = 1
    widths = sorted(r.width for r in index.select("width").distinct().collect())
    hits = save_and_reload(
        docs.select(F.col(doc_id).alias("doc"), F.col(text).alias("text"))
        .mapInArrow(_hits(np.packbits(bits, bitorder="little"), widths), f"doc {id_type}, shingle bigint")
        .join(index.select("shingle").distinct(), "shingle", "left_semi").distinct(),
        default_store(spark), "test-item-hits")

    slack = F.sqrt(F.lit(math.log(1 / miss_probability) / 2) / F.col("sketch"))
    candidates = (hits.join(index.where("picked > 0"), "shingle").groupBy("doc", "item", "sketch")
                  .agg(F.sum("picked").alias("found"))
                  .where(F.col("found") >= (F.lit(containment) - slack) * F.col("sketch")).select("doc", "item"))
    exact = (hits.join(index, "shingle").join(candidates, ["doc", "item"], "left_semi")
             .groupBy("doc", "item", "item_shingles").agg(F.countDistinct("shingle").alias("shared_shingles"))
             .where(F.col("shared_shingles") >= F.lit(containment) * F.col("item_shingles")))
    return exact.select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), "shared_shingles", "item_shingles",
                        (F.col("shared_shingles") / F.col("item_shingles")).alias("containment"))


def leaked_test_items(spark: SparkSession, data: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and the contained share."""
    return find_test_items(spark.read.parquet(f"{data}/documents.parquet"),
                           spark.read.parquet(f"{data}/benchmark.parquet"))


def remove_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The documents that contain no test item; columns stay as they are, rows without an id stay."""
    leaked = find_test_items(docs, items, doc_id=doc_id, **options).select(F.col(doc_id)).distinct()
    return docs.join(leaked, doc_id, "left_anti").select(*docs.columns)
