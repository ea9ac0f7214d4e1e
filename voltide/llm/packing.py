"""Conflict-constrained best-fit packing of documents into training sequences.

Documents are dealt by hash to packing groups of a bounded expected size, so
copies and sources spread evenly over them, and each group is packed on its
own.  Open bins are ordered by the room they have left, and each carries a
bitmap of its sources and one of its duplicate clusters.  A document goes to
the tightest bin that has room and shares neither: the search starts at the
first bin with enough room and goes on to its successors until one fits.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Expected documents in a packing group; the number of groups grows with the input.
GROUP_ROWS = 4096


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each item, largest first; ``sources`` and ``clusters`` are bitmaps with the item's bit or 0."""
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    held_sources, held_clusters, open_bins = [], [], []
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        size, source, cluster = sizes[k], sources[k], clusters[k]
        for at in range(bisect_left(open_bins, (size, -1)), len(open_bins)):
            room, chosen = open_bins[at]
            if not (held_sources[chosen] & source or held_clusters[chosen] & cluster):
                del open_bins[at]
                break
        else:
            room, chosen = capacity, len(held_sources)
            held_sources.append(0)
            held_clusters.append(0)
        held_sources[chosen] |= source
        held_clusters[chosen] |= cluster
        bins[k], offsets[k] = chosen, capacity - room
        if room > size:
            insort(open_bins, (room - size, chosen))
    return bins, offsets


def _bits(values: pd.Series, only_repeated: bool = False) -> list[int]:
    """One bit for each distinct value; 0 for nulls and, if asked, for values that occur once and so cannot conflict."""
    codes, _ = pd.factorize(values.where(values.duplicated(keep=False)) if only_repeated else values)
    return [1 << int(c) if c >= 0 else 0 for c in codes]


def pack_documents(docs: DataFrame, capacity: int = 8192, doc_id: str = "doc_id", text: str = "text",
                   source: str = "source", cluster: str | None = None) -> DataFrame:
    """Pack whole documents into bins of ``capacity`` UTF-8 bytes.

    No bin holds two documents of one source or of one duplicate cluster.
    ``cluster`` names a column with cluster ids; without it, equal texts are
    a cluster.  Null sources and clusters conflict with nothing.  A longer
    document is cut into full pieces, each a bin of its own, and a rest that
    is packed like a document.  Null and empty texts have nothing to pack and
    are in no bin.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` and
    ``size`` in bytes within the text, ``bin_id`` and ``bin_offset``.
    """
    rows = docs.select(F.col(doc_id).alias("doc"), F.octet_length(text).alias("length"),
                       F.col(source).cast("string").alias("source"),
                       (F.col(cluster).cast("string") if cluster else F.xxhash64(text).cast("string")).alias("cluster")
                       ).where("length > 0")
    groups = max(1, -(-rows.count() // GROUP_ROWS))
    id_type = docs.schema[doc_id].dataType.simpleString()
    rows = rows.withColumn("pack", F.pmod(F.xxhash64("doc", "cluster", "length"), F.lit(groups)))
    whole = (rows.where(f"length >= {capacity}")
             .select("doc", F.explode(F.sequence(F.lit(0), F.expr(f"cast(length div {capacity} as int)") - 1)).alias("piece"))
             .select("doc", "piece", (F.col("piece").cast("long") * capacity).alias("start"), F.lit(capacity).cast("long").alias("size"),
                     F.concat_ws("-", F.lit("full"), F.col("doc").cast("string"), "piece").alias("bin_id"),
                     F.lit(0).cast("long").alias("bin_offset")))

    def pack(items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values(["doc", "length", "cluster"], ignore_index=True)
        size = items["length"] % capacity
        bins, offsets = best_fit(size.tolist(), _bits(items["source"]), _bits(items["cluster"], True), capacity)
        return pd.DataFrame({"doc": items["doc"], "piece": items["length"] // capacity, "start": items["length"] - size,
                             "size": size, "bin_id": items["pack"].astype(str) + "-" + pd.Series(bins, dtype=int).astype(str),
                             "bin_offset": offsets})

    rests = (rows.where(f"length % {capacity} > 0").groupBy("pack")
             .applyInPandas(pack, f"doc {id_type}, piece int, start bigint, size bigint, bin_id string, bin_offset bigint"))
    return whole.unionByName(rests).withColumnRenamed("doc", doc_id)


def packed_documents(spark: SparkSession, data: str) -> DataFrame:
    """All documents packed into 8,192-byte sequences."""
    return pack_documents(spark.read.parquet(f"{data}/documents.parquet"))
